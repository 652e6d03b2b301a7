"""Check a store's integrity constraints and recover valid rows from an inconsistent backup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlweave.functions.addresses import too_long
from crawlweave.plans.frames import union_all
from crawlweave.plans.lineage import materialize, materialize_measured
from crawlweave.plans.skew import lookup_join
from crawlweave.schemas import BACKUP_COLUMNS, STORE_TABLES, TableSpec
from crawlweave.state import CrawlState


def check_integrity(state: CrawlState) -> DataFrame:
    """Count ``violations`` per ``table_name`` and ``rule``, including zero counts.

    The rules are 'not_null', 'primary_key', 'unique_url', 'too_long', and one per foreign key to
    the URL table, named after its column.
    """
    table_reports = [
        _check_table(name, table) for name, table in state.tables().items()
    ]
    return union_all([*table_reports, _check_foreign_keys(state)])


def extract_backup_state(backup: DataFrame) -> CrawlState:
    """Extract the tables from a backup as is, including invalid rows."""
    return CrawlState(
        **{
            name: backup.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for name, column in BACKUP_COLUMNS.items()
        }
    )


def restore_backup(backup: DataFrame) -> tuple[CrawlState, DataFrame]:
    """Restore a backup's valid rows, returning the state and the ``outcome`` of each ``row_id``.

    The outcome is the first match among 'invalid', 'duplicate' (of a valid row with a lower
    ``row_id``), 'orphan' (references an unrestored URL), 'repaired' (a URL whose dangling canonical
    is set to null) and 'loaded'. Ids are never reused, even if they appear only in rejected rows.
    """
    row_keys, id_stats = materialize_measured(
        _extract_backup_keys(backup),
        highest=F.expr("max(greatest(first_id, second_id))"),
    )
    valid_rows = row_keys.filter("valid")
    duplicates = _find_duplicate_row_ids(
        valid_rows, "table_name", "first_id", "second_key"
    ).union(_find_duplicate_row_ids(valid_rows.filter("url IS NOT NULL"), "url"))
    row_keys = materialize(
        row_keys.join(
            duplicates.distinct().withColumn("copy", F.lit(True)), "row_id", "left"
        )
    )

    deduped = row_keys.filter("valid AND copy IS NULL")
    restored_ids = deduped.filter("table_name = 'urls'").selectExpr("first_id AS id")
    url_refs = deduped.selectExpr(
        "row_id", "explode(array_compact(array(first_id, second_id))) AS id"
    )
    dangling = (
        lookup_join(url_refs, restored_ids, "id", "anti").select("row_id").distinct()
    )
    outcome_sql = """
        CASE WHEN NOT valid THEN 'invalid'
             WHEN copy THEN 'duplicate'
             WHEN dangling THEN IF(table_name = 'urls', 'repaired', 'orphan')
             ELSE 'loaded' END"""
    flagged_rows = row_keys.join(
        dangling.withColumn("dangling", F.lit(True)), "row_id", "left"
    )
    outcomes = materialize(
        flagged_rows.selectExpr("row_id", f"{outcome_sql} AS outcome")
    )

    restored_rows = backup.join(
        outcomes.filter("outcome IN ('loaded', 'repaired')"), "row_id"
    )
    tables = {
        name: restored_rows.filter(f"{column} IS NOT NULL").select(
            f"{column}.*", "outcome"
        )
        for name, column in BACKUP_COLUMNS.items()
    }
    tables["urls"] = tables["urls"].withColumn(
        "canonical_url_id", F.expr("IF(outcome = 'repaired', NULL, canonical_url_id)")
    )
    tables = {name: table.drop("outcome") for name, table in tables.items()}
    return CrawlState(**tables, last_id=max(id_stats["highest"] or 0, 0)), outcomes


def _has_null(spec: TableSpec, prefix: str = "") -> str:
    return " OR ".join(f"{prefix}{column} IS NULL" for column in spec.required)


def _build_violation_report(
    df: DataFrame, count_exprs: dict[tuple[str, str], str]
) -> DataFrame:
    """Evaluate SQL aggregates over ``df`` and unpivot them to one row per table and rule."""
    stack_args = ", ".join(
        f"'{table}', '{rule}', {expr}" for (table, rule), expr in count_exprs.items()
    )
    return df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (table_name, rule, violations)"
    )


def _check_table(name: str, table: DataFrame) -> DataFrame:
    spec = STORE_TABLES[name]

    def count_duplicates(*columns: str) -> str:
        key = ", ".join(columns)
        return f"count({key}) - count(DISTINCT {key})"

    count_exprs = {
        "not_null": f"count_if({_has_null(spec)})",
        "primary_key": count_duplicates(*spec.key),
    }
    if spec.address:
        count_exprs["too_long"] = f"count_if({too_long(spec.address)})"
    if name == "urls":
        count_exprs["unique_url"] = count_duplicates("url")
    return _build_violation_report(
        table, {(name, rule): expr for rule, expr in count_exprs.items()}
    )


def _check_foreign_keys(state: CrawlState) -> DataFrame:
    """Check all foreign keys with a single join on the distinct referenced ids."""
    foreign_keys = [
        (name, column) for name, spec in STORE_TABLES.items() for column in spec.url_ids
    ]
    url_refs = union_all(
        getattr(state, name)
        .selectExpr(f"{index} AS foreign_key", f"{column} AS id")
        .dropna()
        for index, (name, column) in enumerate(foreign_keys)
    )
    existing_ids = state.urls.select("id").distinct().withColumn("known", F.lit(True))
    ref_counts = url_refs.groupBy("foreign_key", "id").count()
    return _build_violation_report(
        ref_counts.join(existing_ids, "id", "left").filter("known IS NULL"),
        {
            rule: f"coalesce(sum(IF(foreign_key = {index}, count, 0)), 0)"
            for index, rule in enumerate(foreign_keys)
        },
    )


def _extract_backup_keys(backup: DataFrame) -> DataFrame:
    """Extract each backup row's validity flag and the keys needed for cross-row checks."""
    structs = {
        name: (column, STORE_TABLES[name]) for name, column in BACKUP_COLUMNS.items()
    }
    non_null_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in BACKUP_COLUMNS.values()
    )
    cases = []
    for name, (column, spec) in structs.items():
        error_conditions = [f"{non_null_count} > 1", _has_null(spec, f"{column}.")]
        if spec.address:
            error_conditions.append(too_long(f"{column}.{spec.address}"))
        id_cols = [
            f"{column}.{field}" for field in dict.fromkeys(spec.key + spec.url_ids)
        ] + ["NULL"]
        cases.append(f"""WHEN {column} IS NOT NULL THEN struct(
                '{name}' AS table_name,
                NOT ({" OR ".join(error_conditions)}) AS valid,
                {id_cols[0]} AS first_id,
                {id_cols[1]} AS second_id,
                {id_cols[1] if len(spec.key) > 1 else 0} AS second_key)""")
    keyed_rows = backup.selectExpr(
        "row_id", "url_row.url", f"CASE {' '.join(cases)} END AS keys"
    )
    return keyed_rows.select("row_id", "url", "keys.*").fillna(False, ["valid"])


def _find_duplicate_row_ids(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return every ``row_id`` except the lowest for each key."""
    first_row_ids = df.groupBy(*key_cols).agg(F.min("row_id").alias("row_id"))
    return df.select("row_id").join(first_row_ids, "row_id", "anti")
