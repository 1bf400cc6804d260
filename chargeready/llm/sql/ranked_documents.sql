-- The ten best documents of every benchmark item by integer term weights.
WITH found AS (
    SELECT 'd' AS side, doc_id AS id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
    UNION ALL
    SELECT 'i', item_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) FROM benchmark
), terms AS (
    SELECT side, id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS tf FROM found GROUP BY ALL
), texts AS (
    SELECT id, sum(tf)::BIGINT AS n FROM terms WHERE side = 'd' GROUP BY id
), total AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM texts
), lengths AS (
    SELECT id, 100 - 90 + ((90 * n * docs) // total.terms) AS m FROM texts, total
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM terms, total WHERE side = 'd' GROUP BY term
), scores AS (
    SELECT i.id AS item_id, d.id AS doc_id, sum(w * ((1000000000 * d.tf) // (1000 * d.tf + 8 * m)))::BIGINT AS score
    FROM terms i JOIN terms d USING (term) JOIN weights USING (term) JOIN lengths ON lengths.id = d.id
    WHERE i.side = 'i' AND d.side = 'd' GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
