-- The identified entries with the folded wording of their project.
SELECT *, trim(regexp_replace(lower(strip_accents(wording)), '[^a-z0-9]+', ' ', 'g')) AS project_key
FROM (
    SELECT *, CASE WHEN source_feed <> 'FONDS_VERT' THEN title
                   WHEN title LIKE '[%]%' THEN split_part(title[strpos(title, ']') + 1:], '—', 1)
                   ELSE split_part(title, '—', 1) END AS wording
    FROM ${identified_entries}
)
WHERE project_key <> ''
