"""Reference SQL for the URL rules: every rule tried on every page."""

URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), cut AS (
  SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(substr(rest, length(regexp_extract(rest, '^[^/?#]*')) + 1), '^[^?#]*') AS path
  FROM cut
), fitting AS (
  SELECT p.page_id, r.*, row_number() OVER (PARTITION BY p.page_id ORDER BY length(rule_host || rule_path) DESC) AS place
  FROM parts p JOIN rules r
    ON ('.' || p.host) LIKE ('%.' || r.rule_host) AND starts_with(p.path, r.rule_path)
)
SELECT p.page_id, p.host, p.path, f.rule_host || f.rule_path AS rule, coalesce(f.rule_verdict, 'allow') AS verdict
FROM parts p LEFT JOIN fitting f ON f.page_id = p.page_id AND f.place = 1
"""
