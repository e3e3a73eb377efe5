"""Tests for the landed CSV and JSON file readers. All file contents, including corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from grantbook.schemas import LANDED_LINES_SCHEMA
from grantbook.sources import queries
from grantbook.sources.delimited import DelimitedFiles
from grantbook.sources.feed_files import (
    AGENCY_FORMAT,
    GREEN_FUND_FORMAT,
    INCOME_FORMAT,
    read_green_fund_folder,
)
from grantbook.sources.landing import read_landing_folder
from grantbook.sources.override_files import tokenize_documents, read_override_documents
from grantbook.sources.wrapped_records import join_wrapped_records
from tests.plain_readers import ReferenceFileReader, parse_override_codes
from tests.support import (
    assert_same_rows,
    frame,
    landed,
    settings,
    run_reference_sql,
    to_sorted_tuples,
    write_tables,
)

READERS = {
    queries.read_investment_files: ReferenceFileReader.investment,
    queries.read_green_fund_files: ReferenceFileReader.green_fund,
    queries.read_agency_files: ReferenceFileReader.agency,
    queries.read_override_files: ReferenceFileReader.overrides,
    queries.quarantine_malformed_lines: ReferenceFileReader.malformed,
}


def parse_records(lines_df, file_format=AGENCY_FORMAT):
    return DelimitedFiles(lines_df, file_format).records(file_format)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", READERS)
def test_readers_match_python_reference(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), READERS[query](ReferenceFileReader(data_dir))
    )


def test_income_reader_matches_python_reference(spark, data_dir, tmp_path):
    raw_rows = ReferenceFileReader(data_dir).raw_income()
    income_df = queries.read_income_files(spark, data_dir)
    assert to_sorted_tuples(income_df, "file_id", "line_no") == [
        (row["file_id"], row["line_no"]) for row in raw_rows if row["code_geo"]
    ]
    cleaned_rows = run_reference_sql(
        write_tables(tmp_path, commune_income=raw_rows), "load_income_feed"
    )
    assert_same_rows(income_df.drop("file_id", "line_no"), cleaned_rows)


def test_detects_delimiter_and_columns_per_file(spark):
    files = {
        "agency_2026_1.csv": '"a,b,c";objet;montant\nx;"say ""hi""; go";\n;5" pipe;1\n"open;b;c',
        "agency_2026_2.csv": "objet|x,montant\na|b,2",
        "agency_2026_3.csv": 'objet\n""\n \na,b',
    }
    records_df = parse_records(frame(spark, LANDED_LINES_SCHEMA, landed(files)))
    assert to_sorted_tuples(
        records_df, "file_id", "line_no", "field_separator", "objet", "montant"
    ) == [
        (1, 2, ";", 'say "hi"; go', None),
        (1, 3, ";", '5" pipe', "1"),
        (1, 4, ";", "b", "c"),
        (2, 2, ",", None, "2"),
        (3, 2, ",", None, None),
        (3, 3, ",", " ", None),
    ]


def test_income_headers_are_matched_in_priority_order(spark):
    files = {
        "income_2021_1.csv": "old code geo;CODE GÉO;"
        "[DISP] dont revenus d'activité;[DISP] activité;[DISP] revenus d'activité\n"
        "a;b;c;d;e",
        "income_2021_2.csv": "code_geo;[DEC] activité;dont revenus d\x92activité;[disp] activité\na;b;c;d",
    }
    records_df = parse_records(
        frame(spark, LANDED_LINES_SCHEMA, landed(files)), INCOME_FORMAT
    )
    assert to_sorted_tuples(
        records_df, "file_id", "code_geo", "pct_activite", "gini"
    ) == [(1, "b", "e", None), (2, "a", "c", None)]


def test_missing_columns_are_listed_per_file(spark, awkward_dir):
    formats_df = queries.landed_file_formats(spark, awkward_dir)
    assert formats_df.count() == 11
    assert to_sorted_tuples(
        formats_df.filter("size(absent_columns) > 0"),
        "file_id",
        "field_separator",
        "absent_columns",
    ) == [
        (2, ";", ["programme"]),
        (3, ",", ["siren"]),
        (13, ";", ["com_name", "dep_code"]),
        (14, ";", ["code_geo"]),
    ]


def test_unreadable_files_are_logged_as_errors(spark, awkward_dir, caplog):
    queries.read_income_files(spark, awkward_dir)
    queries.read_override_files(spark, awkward_dir)
    assert [
        record.args[0] for record in caplog.records if record.levelname == "ERROR"
    ] == [
        "income_2021_14.csv",
        "overrides_2025_8.json",
    ]


def test_quarantine_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = to_sorted_tuples(
        queries.quarantine_malformed_lines(spark, awkward_dir, str(tmp_path))
    )
    assert (
        to_sorted_tuples(
            queries.quarantine_malformed_lines(spark, awkward_dir, str(tmp_path))
        )
        == first_run_rows
    )


def make_override_documents():
    member = '"1": {"code_commune": "A"}'
    documents = [
        "",
        "{}",
        " {\n\n} ",
        "[]",
        "7",
        '"x"',
        "{,}",
        "{",
        "}",
        "}{",
        f"[{{{member}}}]",
        f"{{{member}]",
    ]
    documents += [
        f"{{{member}{suffix}"
        for suffix in ("}", ",}", "} x", "}{}", "},", ', "1": 5}', ', "2": NaN}', ",,}")
    ]
    documents += [
        f'{{"1": {{"code_commune": "B"}}, {member}}}',
        "{'1': {'code_commune': 'A'}}",
        '{"1": "a\nb"}',
    ]
    documents += [
        '{"1": {"code_commune": "A", "code_commune": "B", "x": {"k": 1, "k": 2}}}'
    ]
    overrides = {
        ' é"{[,\\': {
            "code_commune": ' 4"]},\\',
            "more": [1, {"code_commune": "no"}, [], {}],
        },
        "": {"code_commune": ""},
        "number": {"code_commune": 13055},
        "nested": {"code_commune": {"code_commune": "no"}},
        "none": {"code_commune": None},
        "text": '{"code_commune": "no"}',
        "list": [{"code_commune": "no"}],
        "case": {"CODE_COMMUNE": "no"},
        "null": None,
        "last": {"montant": -1.5e3, "code_commune": "04070"},
    }
    valid_documents = [
        json.dumps(overrides, indent=indent, ensure_ascii=bool(indent))
        for indent in (None, 0, 2)
    ]
    rng = Random(8)
    for document in rng.choices(valid_documents, k=300):
        position = rng.randrange(len(document))
        inserted_text = rng.choice(["", *'{}[],:"\\\n x0'])
        removed_count = rng.randrange(2)
        documents.append(
            document[:position] + inserted_text + document[position + removed_count :]
        )
    return documents + valid_documents


def test_override_parsing_matches_python_reference(spark):
    documents = dict(enumerate(make_override_documents()))
    lines = landed(
        {
            f"overrides_2024_{file_id}.json": document
            for file_id, document in documents.items()
        }
    )
    result = read_override_documents(
        frame(spark, LANDED_LINES_SCHEMA, lines).repartition(5), lines_per_block=4
    )
    expected_codes = {
        file_id: parse_override_codes(document)
        for file_id, document in documents.items()
    }
    assert {documents[row.file_id] for row in result.errors.collect()} == {
        documents[file_id] for file_id, codes in expected_codes.items() if codes is None
    }
    assert to_sorted_tuples(
        result.overrides, "file_id", "application_no", "commune_code"
    ) == sorted(
        (file_id, *member)
        for file_id, codes in expected_codes.items()
        for member in (codes or {}).items()
    )


def test_large_json_member_is_not_aggregated_into_one_row(spark):
    nested_members = {str(i): {"code_commune": "no"} for i in range(3000)}
    files = {
        "overrides_2024_1.json": json.dumps(
            {"data": {**nested_members, "code_commune": "13055"}}, indent=1
        ),
        "overrides_2024_2.json": '{"1":' + "\njunk" * 3000 + "}",
    }
    lines_df = frame(spark, LANDED_LINES_SCHEMA, landed(files))
    assert tokenize_documents(lines_df).agg(F.max(length("body"))).first()[0] < 40
    assert to_sorted_tuples(read_override_documents(lines_df).overrides) == [
        (1, 2024, "data", "13055")
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "green_fund_2024_000007.csv": "\n".join(
            f"é{line_no}" * (line_no % 5) for line_no in range(1, 1500)
        ),
        "overrides_2023_9.json": "{\n}",
        "agency_2026_12.csv": "objet\n\nx",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.replace("\n", "\r\n").encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(read_landing_folder(spark, str(tmp_path)), landed(files))


def test_parses_multiline_records(spark):
    files = {
        "agency_2026_1.csv": 'objet,montant\n"a\n\n""b""\nc","1\n"\n"d\ne",2\n"f",3',
        "agency_2026_2.csv": 'objet,montant\n5" pipe,1\ng,2',
    }
    reader = DelimitedFiles(
        frame(spark, LANDED_LINES_SCHEMA, landed(files)), AGENCY_FORMAT, multi_line=True
    )
    assert to_sorted_tuples(
        reader.records(AGENCY_FORMAT), "file_id", "line_no", "objet", "montant"
    ) == [
        (1, 2, 'a\n\n"b"\nc', "1\n"),
        (1, 7, "d\ne", "2"),
        (1, 9, "f", "3"),
        (2, 2, '5" pipe', "1"),
        (2, 3, "g", "2"),
    ]


def test_random_quotes_and_line_breaks_match_python_csv_reader(spark):
    rng = Random(9)
    texts = [
        "header\n" + "".join(rng.choices('"",,\n\nab', k=rng.randrange(90)))
        for _ in range(300)
    ]
    files = {
        f"green_fund_2024_{file_id}.csv": text for file_id, text in enumerate(texts)
    }
    lines_df = (
        frame(spark, LANDED_LINES_SCHEMA, landed(files))
        .repartition(5)
        .withColumn("field_separator", lit(","))
    )
    result = join_wrapped_records(lines_df, lines_per_block=3)

    expected_records, expected_unclosed = [], []
    for file_id, text in enumerate(texts):
        # The appended sentinel line parses as a separate record unless the last quote is unclosed.
        reader, first_line, line_count = (
            csv.reader(io.StringIO(f"{text}\nend")),
            1,
            text.count("\n") + 1,
        )
        for fields in reader:
            if reader.line_num > line_count:
                expected_unclosed += [
                    (file_id, line_no) for line_no in range(first_line, line_count + 1)
                ]
            elif fields and first_line > 1:
                expected_records.append((file_id, first_line, fields))
            first_line = reader.line_num + 1
    fields_df = DelimitedFiles(result.records, GREEN_FUND_FORMAT).split_lines(
        GREEN_FUND_FORMAT
    )
    assert (
        to_sorted_tuples(fields_df, "file_id", "line_no", "fields") == expected_records
    )
    assert to_sorted_tuples(result.unclosed, "file_id", "line_no") == expected_unclosed


def test_keeps_records_with_stray_quotes_and_quarantines_unclosed_record(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    quarantine_dir = str(tmp_path / "quarantine")
    landing_dir.mkdir()
    text = 'nom_du_projet,montant_engage\npipe 5",1\n"school\r\nnorth",2\npipe 6",3\n"never closed,4\nswallowed,5\n'
    (landing_dir / "green_fund_2023_1.csv").write_bytes(text.encode())
    records_df = read_green_fund_folder(spark, str(landing_dir), quarantine_dir)
    assert to_sorted_tuples(
        records_df, "montant_engage", "nom_du_projet", "line_count"
    ) == [
        ("1", 'pipe 5"', 1),
        ("2", "school\nnorth", 2),
        ("3", 'pipe 6"', 1),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(quarantine_dir), "line_no", "reason"
    ) == [(6, "unclosed_quote"), (7, "unclosed_quote")]


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "agency_2026_1.csv.gz").write_bytes(gzip.compress(b"objet\nx\n"))
    assert to_sorted_tuples(
        parse_records(read_landing_folder(spark, str(tmp_path))), "objet"
    ) == [("x",)]


@pytest.mark.parametrize(
    ("other", "message"),
    [("notes.txt", "is not named"), ("zoning_2025_01.csv", "same id")],
)
def test_rejects_invalid_file_name_or_duplicate_file_id(
    spark, tmp_path, other, message
):
    for name in ("agency_2026_1.csv", other):
        (tmp_path / name).write_text("x")
    with pytest.raises(ValueError, match=message):
        read_landing_folder(spark, str(tmp_path))
