"""Training-table jobs: annual features joined to annual disaster labels.

The whole chain is one lazy plan from the raw tables: readings and weather to
monthly and annual panels, storm deliveries to monthly impact and annual
labels, and an inner join of the two on county, state and year. County-years
without features or without any county-level storm record do not appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, KEYS, LABELS, MEASURES
from envpanel.functions.parsing import county_key
from envpanel.operators import impact, panel
from envpanel.plans import inputs
from envpanel.plans.panels import ANNUAL_FEATURE_TABLE_SQL
from envpanel.plans.storms import ANNUAL_LABELS_SQL
from envpanel.session import job_path
from envpanel.sources.tables import read_table, write_table


def join_labels(features: DataFrame, labels: DataFrame, label_columns: list[str] | None = None) -> DataFrame:
    """Inner join of annual features and labels on county, state and year (keys already normalized)."""
    label_columns = LABELS if label_columns is None else label_columns
    lab = labels.select(
        F.col("CZ_Name").alias(KEYS[0]), F.col("State").alias(KEYS[1]), "year", *label_columns
    )
    return features.join(lab, [*KEYS, "year"], "inner").select(*KEYS, "year", *MEASURES, *label_columns)


def annual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.annual_labels(impact.impact_wide_from_events(inputs.readable_events(spark, data_dir)))


def training_table(spark: SparkSession, data_dir: str, label_columns: list[str] | None = None) -> DataFrame:
    """Lazy training table with the chosen labels."""
    features = panel.annual_feature_table(inputs.annual(spark, data_dir))
    return join_labels(features, annual_labels(spark, data_dir), label_columns)


def county_year_disaster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each county and year: the mean readings and how many disasters struck (the count training table)."""
    return training_table(spark, data_dir, [COUNT_LABEL])


def coverage_counts(stages: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows and non-NULL values of each listed column after each stage: one aggregation per stage."""
    parts = []
    for stage, (df, columns) in stages.items():
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in columns])
        long = counts.unpivot(["rows"], columns, "column_name", "present")
        parts.append(long.select(F.lit(stage).alias("stage"), "column_name", "rows", "present"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values of every feature and label column after the features, labels and training stages."""
    features = write_table(panel.annual_feature_table(inputs.annual(spark, data_dir)), job_path(spark, data_dir, "coverage", "annual_features"))
    labels = write_table(annual_labels(spark, data_dir), job_path(spark, data_dir, "coverage", "annual_labels"))
    training = join_labels(features, labels)
    return coverage_counts({
        "annual_features": (features, MEASURES),
        "labels": (labels, LABELS),
        "training": (training, MEASURES + LABELS),
    })


def training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tables for all four labels from the raw inputs, with intermediates and coverage written.

    Intermediate monthly and annual tables are written and read back, which also cuts the
    lineage, so each later stage starts from a table instead of recomputing the chain.
    """
    def path(*parts: str) -> str:
        return job_path(spark, data_dir, "training", *parts)

    monthly = write_table(inputs.monthly_wide(spark, data_dir), path("monthly_panel"))
    features = write_table(panel.annual_feature_table(panel.annual_panel(monthly)), path("annual_features"))
    monthly_impact = write_table(impact.monthly_impact(inputs.readable_events(spark, data_dir)), path("monthly_impact"))
    wide = write_table(impact.impact_wide(monthly_impact), path("impact_wide"))
    labels = write_table(impact.annual_labels(wide), path("annual_labels"))
    training = write_table(join_labels(features, labels), path("all_labels"))
    for label in LABELS:
        write_table(training.select(*KEYS, "year", *MEASURES, label), path(label))
    write_table(coverage_counts({
        "annual_features": (features, MEASURES),
        "labels": (labels, LABELS),
        "training": (training, MEASURES + LABELS),
    }), path("coverage"))
    return training


def focus_county_training_rows(spark: SparkSession, data_dir: str, list_name: str = "training") -> DataFrame:
    """Count training rows of counties on an allow-list, matched by county name alone (any state)."""
    focus = read_table(spark, data_dir, "focus_counties")
    names = focus.where(F.col("list_name") == list_name).select(county_key("county_name").alias(KEYS[0])).distinct()
    return county_year_disaster_counts(spark, data_dir).join(names, KEYS[0], "left_semi")


# ---- SQL checks of the jobs above ----

TRAINING_TABLES_SQL = f"""
SELECT f.*, l.Disasters_By_Count, l.Disasters_By_Damage, l.Disasters_By_Deaths, l.Disasters_By_Injuries
FROM ({ANNUAL_FEATURE_TABLE_SQL}) f
JOIN ({ANNUAL_LABELS_SQL}) l ON f.County_Name = l.CZ_Name AND f.State_Name = l.State AND f.year = l.year
"""

COUNTY_YEAR_DISASTER_COUNTS_SQL = f"""
SELECT f.*, l.Disasters_By_Count
FROM ({ANNUAL_FEATURE_TABLE_SQL}) f
JOIN ({ANNUAL_LABELS_SQL}) l ON f.County_Name = l.CZ_Name AND f.State_Name = l.State AND f.year = l.year
"""

FOCUS_COUNTY_TRAINING_ROWS_SQL = f"""
SELECT * FROM ({COUNTY_YEAR_DISASTER_COUNTS_SQL}) t
WHERE County_Name IN (SELECT upper(trim(county_name)) FROM focus_counties WHERE list_name = 'training')
"""

_PRESENT = ", ".join(f"count(\"{c}\") AS \"{c}\"" for c in MEASURES + LABELS)

STAGE_COVERAGE_COUNTS_SQL = f"""
WITH f AS ({ANNUAL_FEATURE_TABLE_SQL}), l AS ({ANNUAL_LABELS_SQL}), t AS ({TRAINING_TABLES_SQL}),
fc AS (SELECT count(*) AS rows, {', '.join(f'count("{c}") AS "{c}"' for c in MEASURES)} FROM f),
lc AS (SELECT count(*) AS rows, {', '.join(f'count("{c}") AS "{c}"' for c in LABELS)} FROM l),
tc AS (SELECT count(*) AS rows, {_PRESENT} FROM t)
SELECT 'annual_features' AS stage, column_name, rows, present FROM (UNPIVOT fc ON {', '.join(f'"{c}"' for c in MEASURES)} INTO NAME column_name VALUE present)
UNION ALL
SELECT 'labels', column_name, rows, present FROM (UNPIVOT lc ON {', '.join(LABELS)} INTO NAME column_name VALUE present)
UNION ALL
SELECT 'training', column_name, rows, present FROM (UNPIVOT tc ON {', '.join(f'"{c}"' for c in MEASURES + LABELS)} INTO NAME column_name VALUE present)
"""
