WITH RECURSIVE entries AS ${identified_entries}, names AS (
    SELECT DISTINCT beneficiary_id, beneficiary_department,
           trim(regexp_replace(lower(strip_accents(beneficiary_name)), '[^a-z0-9]+', ' ', 'g')) AS name
    FROM entries
    WHERE name <> ''
), links AS (
    SELECT DISTINCT a.beneficiary_id AS one, b.beneficiary_id AS other
    FROM names a JOIN names b USING (beneficiary_department, name)
), reach(beneficiary_id, reached) AS (
    SELECT DISTINCT beneficiary_id, beneficiary_id FROM entries
    UNION
    SELECT beneficiary_id, other FROM reach JOIN links ON reached = one
), ids AS (
    SELECT beneficiary_id, min(reached) AS entity_id FROM reach GROUP BY ALL
), entities AS (
    SELECT entity_id,
           count(DISTINCT beneficiary_id) AS entity_ids,
           count(*) AS entity_projects,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS entity_amount
    FROM entries JOIN ids USING (beneficiary_id)
    GROUP BY ALL
)
SELECT * FROM ids JOIN entities USING (entity_id)
