"""Plain SQL statements of the measurement transforms, for checking the DataFrame
jobs against an independent engine (DuckDB) over the same ``measurements`` table."""

from itertools import combinations

_V = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

_STATS = "stats AS (SELECT " + ", ".join(
    f"min({v}) AS lo_{v}, max({v}) AS hi_{v}, avg({v}) AS mean_{v}, stddev_samp({v}) AS sd_{v}, "
    f"quantile_cont({v}, 0.25) AS q1_{v}, quantile_cont({v}, 0.5) AS q2_{v}, "
    f"quantile_cont({v}, 0.75) AS q3_{v}" for v in _V) + " FROM measurements)"


def _log(v):
    return f"CASE WHEN {v} > 0 THEN ln({v}) END"


def _uniform(v, k=5):
    return (f"CAST(CASE WHEN {v} IS NULL OR lo_{v} = hi_{v} THEN NULL WHEN {v} >= hi_{v} THEN {k + 1} "
            f"ELSE floor({k} * ({v} - lo_{v}) / (hi_{v} - lo_{v})) + 1 END AS INTEGER)")


def _quantile(v, k=5):
    return f"CAST(NTILE({k}) OVER (ORDER BY {v} ASC NULLS LAST, measurement_id) AS INTEGER)"


def _robust(v):
    return f"CASE WHEN q3_{v} <> q1_{v} THEN ({v} - q2_{v}) / (q3_{v} - q1_{v}) END"


def _max_abs(v):
    return f"{v} / NULLIF(greatest(abs(lo_{v}), abs(hi_{v})), 0)"


def _min_max(v):
    return f"CASE WHEN hi_{v} <> lo_{v} THEN ({v} - lo_{v}) / (hi_{v} - lo_{v}) * (1.0 - 0.0) + 0.0 END"


def _binarized(v):
    return f"CAST(CASE WHEN {v} >= q2_{v} THEN 1 ELSE 0 END AS INTEGER)"


def _standard(v):
    return f"CASE WHEN sd_{v} <> 0 THEN ({v} - mean_{v}) / sd_{v} END"


def _pairs():
    out = []
    for a, b in combinations(_V, 2):
        out.append(f"{a} * {b} AS {a}_x_{b}_interaction")
        out.append(f"{a} + {b} AS {a}_plus_{b}_interaction")
    return out


_LEVELS = ("levels AS (SELECT species AS level, "
           "CAST(ROW_NUMBER() OVER (ORDER BY species) - 1 AS BIGINT) AS code "
           "FROM (SELECT DISTINCT species FROM measurements WHERE species IS NOT NULL))")
_LABEL = "COALESCE(l.code, (SELECT COUNT(*) FROM levels)) AS species_label_encoded"
_ONE_HOT = [f"CAST(CASE WHEN m.species = '{v}' THEN 1 ELSE 0 END AS INTEGER) AS species_{n}"
            for v, n in [("setosa", "setosa"), ("versicolor", "versicolor"),
                         ("versicolor ", "versicolor_"), ("virginica", "virginica")]]


def _block(expr, suffix):
    return ", ".join(f"{expr(v)} AS {v}_{suffix}" for v in _V)


def _with_stats(select_list):
    return f"WITH {_STATS} SELECT measurement_id, {select_list} FROM measurements, stats"


MEASUREMENT_STAGING_SQL = (
    "SELECT measurement_id, sepal_length, sepal_width, petal_length, petal_width, species FROM measurements")
LOG_POSITIVE_SQL = f"SELECT measurement_id, {_block(_log, 'logged')} FROM measurements"
UNIFORM_BINS_SQL = _with_stats(_block(_uniform, "uniform_bin"))
QUANTILE_BINS_SQL = f"SELECT measurement_id, {_block(_quantile, 'quantile_bin')} FROM measurements"
ROBUST_SCALED_SQL = _with_stats(_block(_robust, "robust_scaled"))
MAX_ABS_SCALED_SQL = _with_stats(_block(_max_abs, "max_absolute_scaled"))
MIN_MAX_SCALED_SQL = _with_stats(_block(_min_max, "max_min_max_scaled"))
MEDIAN_BINARIZED_SQL = _with_stats(_block(_binarized, "binarized"))
THRESHOLD_BINARIZED_SQL = ("SELECT measurement_id, " + ", ".join(
    f"CAST(CASE WHEN {v} >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS {v}_binarized" for v in _V)
    + " FROM measurements")
STANDARDIZED_SQL = _with_stats(_block(_standard, "standardized"))
PAIR_INTERACTIONS_SQL = f"SELECT measurement_id, {', '.join(_pairs())} FROM measurements"
SPECIES_LABEL_CODES_SQL = (f"WITH {_LEVELS} SELECT m.measurement_id, m.species, {_LABEL} "
                           "FROM measurements m LEFT JOIN levels l ON m.species = l.level")
SPECIES_ONE_HOT_SQL = f"SELECT m.measurement_id, {', '.join(_ONE_HOT)} FROM measurements m"
DISTINCT_SPECIES_SQL = ("SELECT species, COUNT(*) AS rows FROM measurements GROUP BY species "
                        "ORDER BY species ASC NULLS LAST")
COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS column_name, COUNT({v}) AS non_null, min({v}) AS min_value, "
    f"max({v}) AS max_value, avg({v}) AS mean_value, stddev_samp({v}) AS stddev_value FROM measurements"
    for v in _V)
SPECIES_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT species, '{v}' AS column_name, COUNT(*) AS rows, COUNT({v}) AS non_null, "
    f"min({v}) AS min_value, max({v}) AS max_value, avg({v}) AS mean_value, "
    f"stddev_samp({v}) AS stddev_value FROM measurements GROUP BY species"
    for v in _V)

_FEATURES = ", ".join([
    ", ".join(_V),
    ", ".join(f"{_quantile(v)} AS {v}_quantile_bin, {_uniform(v)} AS {v}_uniform_bin" for v in _V),
    ", ".join(f"{_robust(v)} AS {v}_robust_scaled, {_max_abs(v)} AS {v}_max_absolute_scaled, "
              f"{_min_max(v)} AS {v}_max_min_max_scaled" for v in _V),
    _block(_log, "logged"), _block(_binarized, "binarized"), _block(_standard, "standardized"),
    ", ".join(_pairs()),
])
FEATURE_TABLE_SQL = (
    f"WITH {_STATS}, {_LEVELS} "
    f"SELECT m.measurement_id, {_FEATURES}, m.species, {_LABEL}, {', '.join(_ONE_HOT)} "
    "FROM measurements m CROSS JOIN stats LEFT JOIN levels l ON m.species = l.level")

_GROUP_STATS = ", ".join(
    f"quantile_cont({v}, 0.25) AS {v}_q1, quantile_cont({v}, 0.5) AS {v}_q2, quantile_cont({v}, 0.75) AS {v}_q3"
    for v in ("sepal_length", "sepal_width", "petal_length", "petal_width"))
SETOSA_RELATIVE_SQL = f"""
WITH stats AS (SELECT {_GROUP_STATS} FROM measurements WHERE species = 'setosa')
SELECT measurement_id,
       {", ".join(f"({v} - {v}_q2) / nullif({v}_q3 - {v}_q1, 0) AS {v}_robust_scaled"
                  for v in ("sepal_length", "sepal_width", "petal_length", "petal_width"))},
       {", ".join(f"CAST(coalesce({v} >= {v}_q2, false) AS INTEGER) AS {v}_binarized"
                  for v in ("sepal_length", "sepal_width", "petal_length", "petal_width"))},
       CAST(coalesce(species = 'setosa', false) AS INTEGER) AS species_setosa
FROM measurements, stats
"""
