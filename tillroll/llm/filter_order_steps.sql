WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(documents.text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT part,
         list_filter([
           CASE WHEN len(words) < 200 THEN 'A' END,
           CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
           CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
           CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
           CASE WHEN doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY body) THEN 'E' END
         ], lambda name: name IS NOT NULL) AS fails,
         coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1), false) AS good,
         coalesce(doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1), false) AS toxic
  FROM texts
), names AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name
), orders AS (
  SELECT [a.name, b.name, c.name, d.name, e.name] AS filters
  FROM names a, names b, names c, names d, names e
  WHERE len(list_distinct(filters)) = 5
), outcomes AS (
  SELECT *, list_contains(fails, filters[step]) AS here, list_has_any(fails, filters[:step - 1]) AS earlier
  FROM judged, orders, range(1, 6) steps(step)
), counted AS (
  SELECT part, filters, step,
         count(*) FILTER (NOT here AND NOT earlier) AS kept,
         count(*) FILTER (here AND NOT earlier) AS removed,
         count(*) FILTER (here AND earlier) AS redundant,
         count(*) FILTER (here AND len(fails) = 1) AS unique_fails,
         count(*) FILTER (here AND NOT earlier AND good) AS good_lost,
         count(*) FILTER (here AND NOT earlier AND toxic) AS toxic_lost
  FROM outcomes
  GROUP BY ALL
)
SELECT part, array_to_string(filters, '') AS filter_order, step::INTEGER AS step,
       kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filters[step]))::BIGINT AS shapley
FROM counted
