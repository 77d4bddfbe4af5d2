WITH urls AS (SELECT DISTINCT page_url, translate(regexp_extract(CASE WHEN strpos(page_url, '://') > 0 THEN substr(page_url, strpos(page_url, '://') + 3) ELSE page_url END, '^[^/?#:]*', 0), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM auction_events WHERE page_url IS NOT NULL),
hosts AS (SELECT DISTINCT host FROM urls WHERE host IS NOT NULL),
cand AS (SELECT host, unnest(range(1, len(string_split(host, '.')) + 1)) AS j FROM hosts),
cand2 AS (SELECT host, j, array_to_string(string_split(host, '.')[len(string_split(host, '.')) - j + 1:], '.') AS suffix FROM cand),
best AS (SELECT c.host, max(c.j) AS j FROM cand2 c JOIN domain_suffixes s ON s.suffix = c.suffix GROUP BY c.host),
hd AS (
  SELECT h.host,
    CASE WHEN b.j IS NOT NULL AND len(string_split(h.host, '.')) > b.j
              AND string_split(h.host, '.')[len(string_split(h.host, '.')) - b.j] <> ''
         THEN array_to_string(string_split(h.host, '.')[len(string_split(h.host, '.')) - b.j:], '.') END AS domain
  FROM hosts h LEFT JOIN best b USING (host))
SELECT u.page_url, u.host, hd.domain FROM urls u LEFT JOIN hd USING (host)
