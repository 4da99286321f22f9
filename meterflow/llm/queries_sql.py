"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents),
placed as (
    select doc_id, len(words) as n, unnest(words) as word, generate_subscripts(words, 1) as place
    from worded),
shingles as (
    select distinct doc_id,
        concat_ws(' ', word, lead(word) over w, lead(word, 2) over w, lead(word, 3) over w) shingle
    from placed window w as (partition by doc_id order by place)
    qualify place <= greatest(n - 3, 1)),
sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents left join shingles using (doc_id) group by 1),
pairs as (
    select a.doc_id, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle) group by 1, 2),
links as materialized (
    select o.doc_id, other
    from pairs o join sizes a on a.doc_id = o.doc_id join sizes b on b.doc_id = other
    where 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached as (
    select doc_id, doc_id as other from documents
    union
    select reached.doc_id, links.other from reached join links on links.doc_id = reached.other)
select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reached join sizes using (doc_id) group by 1, 2
"""

SITE_RULE_VERDICTS = """
with rules (verdict, rule_host, rule_path) as (
    values ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts as (
    select page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host
    from pages)
select page_id, host, path, rule_host || rule_path as rule, verdict
from parts left join rules
    on (host = rule_host or ends_with(host, '.' || rule_host)) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1
"""
