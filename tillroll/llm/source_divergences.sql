WITH texts AS (
  SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
), occurrences AS (
  SELECT row_no, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
  SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_no) >= 3
), groups AS (
  SELECT DISTINCT lang, source FROM texts
), counts AS (
  SELECT lang, source, term, count(row_no)::HUGEINT AS n
  FROM groups JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
  GROUP BY ALL
), shares AS (
  SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
), lang_shares AS (
  SELECT lang, term, 1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
  FROM counts
  GROUP BY lang, term
), sums AS (
  SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b USING (lang, term)
  GROUP BY ALL
), pairs AS (
  SELECT lang, a.source, b.source AS item FROM groups a JOIN groups b USING (lang) WHERE a.source <> b.source
), items AS (
  SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
  FROM pairs LEFT JOIN sums USING (lang, source, item)
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q
  FROM shares JOIN lang_shares USING (lang, term)
  WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
