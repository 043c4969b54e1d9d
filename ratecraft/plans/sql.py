"""DuckDB SQL that states what the split-based jobs return.

The split is written here in its plain form (a window ranking every row of a
stratum), independently of the Spark plan, which never ranks whole strata.
Queries over views named after the tables (``ratings``, ``movies``, ...).
"""

from __future__ import annotations


def _holdout_stage(name: str, source: str, p: str, seed: int) -> str:
    """CTEs ``{name}_flag`` (held_out per row) and ``{name}_side`` (after repair)."""
    return f"""
{name}_base AS (SELECT * FROM {source} WHERE rating IS NOT NULL),
{name}_cuts AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS c FROM {name}_base
),
{name}_keyed AS (
  SELECT b.*,
         1 + len(list_filter(list_slice(k.c, 2, len(k.c) - 1), lambda x: b.rating > x)) AS stratum,
         md5(concat_ws(':', '{seed}', b.user_id, b.movie_id, CAST(trunc(b.rating * 2) AS BIGINT), b.ts)) AS h
  FROM {name}_base b, {name}_cuts k
),
{name}_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY stratum ORDER BY h, rating, user_id, movie_id, ts, title, genres) AS rn,
         count(*) OVER (PARTITION BY stratum) AS stratum_n
  FROM {name}_keyed
),
{name}_flag AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         rn <= ceil(stratum_n * CAST({p} AS DECIMAL(18, 6))) AS held_out
  FROM {name}_ranked
),
{name}_side AS (
  SELECT f.user_id, f.movie_id, f.rating, f.ts, f.title, f.genres, f.held_out,
         f.held_out
           AND f.movie_id IN (SELECT movie_id FROM {name}_flag WHERE NOT held_out)
           AND f.user_id IN (SELECT user_id FROM {name}_flag WHERE NOT held_out) AS kept
  FROM {name}_flag f
)"""


ENRICHED_CTE = """enriched AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
)"""

SPLITS_CTE = (
    ENRICHED_CTE
    + ","
    + _holdout_stage("s1", "enriched", "0.1", 1)
    + """,
dev_input AS (SELECT user_id, movie_id, rating, ts, title, genres FROM s1_side WHERE NOT kept),"""
    + _holdout_stage("s2", "dev_input", "0.2", 2)
    + """,
splits AS (
  SELECT user_id, movie_id, rating, ts, title, genres, 'validation' AS split FROM s1_side WHERE kept
  UNION ALL
  SELECT user_id, movie_id, rating, ts, title, genres, CASE WHEN kept THEN 'test' ELSE 'train' END
  FROM s2_side
),
train AS (SELECT * FROM splits WHERE split = 'train'),
test AS (SELECT * FROM splits WHERE split = 'test'),
dev AS (SELECT * FROM splits WHERE split IN ('train', 'test')),
validation AS (SELECT * FROM splits WHERE split = 'validation')"""
)

WITH_SPLITS = "WITH " + SPLITS_CTE + "\n"

# UTC weekday of epoch seconds, Sunday = 0, for every ts.
DOW = "CAST(((CAST(floor(ts / 86400.0) AS BIGINT) + 4) % 7 + 7) % 7 AS INTEGER)"
# UTC date of epoch seconds, null outside years 1 to 9999.
DAY = "CAST(floor(ts / 86400.0) AS BIGINT)"
DATE = (
    f"CASE WHEN {DAY} BETWEEN -719162 AND 2932896 "
    f"THEN CAST(DATE '1970-01-01' + CAST({DAY} AS INTEGER) AS DATE) END"
)
WEEK = f"CAST((dayofyear({DATE}) - 1) // 7 + 1 AS INTEGER)"


def plain_effects(src: str, p: str) -> str:
    """CTEs {p}_mu, {p}_bi, {p}_bu, {p}_di, {p}_g: unpenalised means over ``src``."""
    return f"""
{p}_mu AS (SELECT avg(rating) AS mu FROM {src}),
{p}_bi AS (
  SELECT movie_id, avg(rating - mu) AS b_i, count(*) AS n FROM {src}, {p}_mu GROUP BY movie_id
),
{p}_r1 AS (
  SELECT s.*, {DOW.replace('ts', 's.ts')} AS day_of_week, m.mu, bi.b_i
  FROM {src} s CROSS JOIN {p}_mu m LEFT JOIN {p}_bi bi ON s.movie_id = bi.movie_id
),
{p}_bu AS (SELECT user_id, avg(rating - mu - b_i) AS b_u, count(*) AS n FROM {p}_r1 GROUP BY user_id),
{p}_r2 AS (SELECT r.*, bu.b_u FROM {p}_r1 r LEFT JOIN {p}_bu bu ON r.user_id = bu.user_id),
{p}_di AS (
  SELECT day_of_week, avg(rating - mu - b_i - b_u) AS d_i, count(*) AS n FROM {p}_r2 GROUP BY day_of_week
),
{p}_r3 AS (SELECT r.*, di.d_i FROM {p}_r2 r LEFT JOIN {p}_di di ON r.day_of_week = di.day_of_week),
{p}_g AS (
  SELECT genres, avg(rating - mu - b_i - b_u - d_i) AS g, count(*) AS n
  FROM {p}_r3 GROUP BY genres HAVING count(*) >= 1000
)"""


def penalised_effects(src: str, p: str, lam: str) -> str:
    """CTEs of the penalised model with penalty expression ``lam`` (a scalar subquery or literal)."""
    return f"""
{p}_lam AS (SELECT CAST({lam} AS DOUBLE) AS lam),
{p}_mu AS (SELECT avg(rating) AS mu FROM {src}),
{p}_bi AS (
  SELECT movie_id, sum(rating - mu) / (count(*) + lam) AS b_i, count(*) AS n
  FROM {src}, {p}_mu, {p}_lam GROUP BY movie_id, lam
),
{p}_r1 AS (
  SELECT s.*, {DOW.replace('ts', 's.ts')} AS day_of_week, m.mu, l.lam, bi.b_i
  FROM {src} s CROSS JOIN {p}_mu m CROSS JOIN {p}_lam l LEFT JOIN {p}_bi bi ON s.movie_id = bi.movie_id
),
{p}_bu AS (
  SELECT user_id, sum(rating - mu - b_i) / (count(*) + any_value(lam)) AS b_u, count(*) AS n
  FROM {p}_r1 GROUP BY user_id
),
{p}_r2 AS (SELECT r.*, bu.b_u FROM {p}_r1 r LEFT JOIN {p}_bu bu ON r.user_id = bu.user_id),
{p}_di AS (
  SELECT day_of_week, avg(rating - mu - b_i - b_u) / (count(*) + any_value(lam)) AS d_i, count(*) AS n
  FROM {p}_r2 GROUP BY day_of_week
),
{p}_r3 AS (SELECT r.*, di.d_i FROM {p}_r2 r LEFT JOIN {p}_di di ON r.day_of_week = di.day_of_week),
{p}_g AS (
  SELECT genres,
         CASE WHEN count(*) >= 1000
              THEN avg(rating - mu - b_i - b_u - d_i) / (count(*) + any_value(lam)) ELSE 0 END AS g,
         count(*) AS n
  FROM {p}_r3 GROUP BY genres
)"""


def scored(rows: str, p: str, genre: bool = True, weekday: bool = True) -> str:
    """SELECT of ``rows`` with ``pred`` from model ``p`` (absent genre group -> 0)."""
    d = " + di.d_i" if weekday else ""
    g = " + coalesce(g.g, 0)" if genre else ""
    return f"""SELECT t.user_id, t.movie_id, t.rating, t.ts, t.genres,
       m.mu + bi.b_i + bu.b_u{d}{g} AS pred
FROM {rows} t CROSS JOIN {p}_mu m
LEFT JOIN {p}_bi bi ON t.movie_id = bi.movie_id
LEFT JOIN {p}_bu bu ON t.user_id = bu.user_id
LEFT JOIN {p}_di di ON {DOW.replace('ts', 't.ts')} = di.day_of_week
LEFT JOIN {p}_g g ON t.genres IS NOT DISTINCT FROM g.genres"""


def clamp_sql(x: str, lo: str = "1", hi: str = "5") -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


def rmse_sql(y: str, pred: str) -> str:
    return f"CASE WHEN count(*) = count({pred}) THEN sqrt(avg(({y} - {pred}) * ({y} - {pred}))) END"


SWEEP_CTE = (
    plain_effects("train", "u")
    + """,
grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(41) t(i)),
sw_mu AS (SELECT avg(rating) AS mu FROM train),
sw_bi AS (
  SELECT lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i
  FROM train, sw_mu, grid GROUP BY lam, movie_id
),
sw_r1 AS (
  SELECT g.lam, t.*, """ + DOW.replace("ts", "t.ts") + """ AS day_of_week, bi.b_i
  FROM train t CROSS JOIN grid g LEFT JOIN sw_bi bi ON bi.lam = g.lam AND bi.movie_id = t.movie_id
),
sw_bu AS (
  SELECT lam, user_id, sum(rating - (SELECT mu FROM sw_mu) - b_i) / (count(*) + lam) AS b_u
  FROM sw_r1 GROUP BY lam, user_id
),
sw_di AS (
  SELECT r.lam, r.day_of_week,
         avg(r.rating - (SELECT mu FROM sw_mu) - r.b_i - bu.b_u) / (count(*) + r.lam) AS d_i
  FROM sw_r1 r LEFT JOIN sw_bu bu ON bu.lam = r.lam AND bu.user_id = r.user_id
  GROUP BY r.lam, r.day_of_week
),
sw_gnum AS (
  SELECT genres, avg(rating - mu - b_i - b_u - d_i) AS num, count(*) AS n FROM u_r3 GROUP BY genres
),
sw_g AS (
  SELECT grid.lam, genres, CASE WHEN n >= 1000 THEN num / (n + grid.lam) ELSE 0 END AS g
  FROM sw_gnum, grid
),
sw_pred AS (
  SELECT g.lam, t.rating,
         (SELECT mu FROM sw_mu) + bi.b_i + bu.b_u + di.d_i + coalesce(gg.g, 0) AS pred
  FROM test t CROSS JOIN grid g
  LEFT JOIN sw_bi bi ON bi.lam = g.lam AND bi.movie_id = t.movie_id
  LEFT JOIN sw_bu bu ON bu.lam = g.lam AND bu.user_id = t.user_id
  LEFT JOIN sw_di di ON di.lam = g.lam AND di.day_of_week = """ + DOW.replace("ts", "t.ts") + """
  LEFT JOIN sw_g gg ON gg.lam = g.lam AND gg.genres IS NOT DISTINCT FROM t.genres
),
sweep AS (SELECT lam, """ + rmse_sql("rating", "pred") + """ AS rmse FROM sw_pred GROUP BY lam),
best AS (
  SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY round(rmse, 6), lam LIMIT 1
),"""
    + penalised_effects("dev", "f", "(SELECT lam FROM best)")
    + """,
final_scored AS ("""
    + scored("validation", "f")
    + """)"""
)

WITH_MODEL = WITH_SPLITS.rstrip() + ",\n" + SWEEP_CTE + "\n"

# Raw-line parsing, stated with string positions instead of Spark's split.
RATING_LINES_PARSED = r"""rl_text AS (SELECT line, regexp_replace(line, '\r$', '') AS t FROM rating_lines),
rl_fields AS (SELECT line, string_split(t, '::') AS f FROM rl_text),
rl_parsed AS (
  SELECT line, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
  FROM rl_fields
),
rl_ok AS (
  SELECT user_id, movie_id, rating, ts FROM rl_parsed
  WHERE nf = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
),
rl_bad AS (
  SELECT line, CASE WHEN nf <> 4 THEN 'field_count' ELSE 'bad_value' END AS reason FROM rl_parsed
  WHERE NOT (nf = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)
)"""

MOVIE_LINES_PARSED = r"""ml_text AS (
  SELECT line, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t FROM movie_lines
),
ml_cut1 AS (SELECT line, t, strpos(t, '::') AS i FROM ml_text),
ml_cut2 AS (
  SELECT line,
         CASE WHEN i = 0 THEN t ELSE left(t, i - 1) END AS id_text,
         CASE WHEN i = 0 THEN NULL ELSE substr(t, i + 2) END AS rest
  FROM ml_cut1
),
ml_parsed AS (
  SELECT line,
         CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
              ELSE left(rest, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
              ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM ml_cut2
),
ml_ok AS (SELECT movie_id, title, genres FROM ml_parsed WHERE movie_id IS NOT NULL),
ml_bad AS (SELECT line FROM ml_parsed WHERE movie_id IS NULL)"""

WITH_LINES = "WITH " + RATING_LINES_PARSED + ",\n" + MOVIE_LINES_PARSED + "\n"
