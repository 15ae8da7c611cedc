"""Probabilistic record linkage between incoming and stored hires."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    unix_date,
    when,
    xxhash64,
)

from hirelake.functions import dates
from hirelake.functions.names import name_key, is_person_name, word_order_variants
from hirelake.operators.hire_counts import ID_COLUMNS
from hirelake.operators.keys import (
    WINDOW_LIMIT,
    semi_join,
    first_per_key,
    split_hot_keys,
    union_all,
)
from hirelake.operators.match_odds import with_match_probability
from hirelake.operators.near_texts import find_fuzzy_candidates
from hirelake.operators.one_edit import one_edit_pairs, swap_pairs
from hirelake.operators.running import OrderedRows
from hirelake.operators.upload_rules import is_header, has_too_few_fields, parse_lines
from hirelake.plans.validation.folders import parse_usable_folder_hires
from hirelake.schemas import (
    CREATE_REQUESTS,
    FOLDER_FILES,
    HIRE_BATCHES,
    HIRE_VALUES,
    HIRES,
    UPLOADS,
)
from hirelake.scratch import settled, materialize_and_clean_up, staged
from hirelake.session import run_concurrently
from hirelake.sources.requests import is_create_request_for
from hirelake.sources.routing import is_routed_to
from hirelake.sources.uploads import parse_archived_lines
from hirelake.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = ("source", "item_id", "position")

# Maximum difference in days for date comparison levels 0, 1 and 2. Anything else is level 3.
_DAY_THRESHOLDS = (0, 7, 45)

# Hires without a valid date sort after all others.
_NULL_DAY_SENTINEL = 2**31 - 1

_TIME_ORDER = ("day", "is_stored", "row")


def link_people_across_feeds(
    spark: SparkSession, location: str, min_probability: float = 0.5
) -> DataFrame:
    """Link each hire in the four feeds to the stored hire that is most likely the same person.

    Name matching ignores case, accents, word order and Cyrillic or Greek spelling; within a department or a job,
    it also allows one single-character edit or transposition. Department, job and date then distinguish people
    with the same name, using weights learned from the data. Links below ``min_probability`` are dropped.

    All incoming hires are included, even those a loader would reject: every upload line and folder record with a
    hire's fields, every batch row and every hire request. Each is identified by its ``source`` table, the ``item_id``
    of its upload, file, batch or request, and its ``position`` within that item.
    """
    hires = settled(_read_all_hires(Warehouse(spark, location))).filter(
        is_person_name(col("key"))
    )
    # Drop names and lineage columns during matching, then join them back on the row id.
    match_inputs = hires.select("row", "is_stored", "key", "day", *ID_COLUMNS)
    scored_pairs = with_match_probability(
        materialize_and_clean_up(partial(_generate_candidate_pairs, match_inputs))
    )

    matches = scored_pairs.filter(col("probability") >= min_probability)
    matches = matches.withColumns(
        {
            "doubt": -col("probability"),
            "gap": coalesce("days_apart", lit(_NULL_DAY_SENTINEL)),
        }
    )
    links = first_per_key(matches, ["row"], ["doubt", "gap", "stored_id"]).join(
        hires.filter(~col("is_stored")), "row"
    )
    stored_names = hires.filter("is_stored").select(
        col("row").alias("stored_id"), col("name").alias("stored_name")
    )
    return links.join(stored_names, "stored_id").select(
        *_LINEAGE_COLUMNS,
        "name",
        "stored_id",
        "stored_name",
        (col("name_level") == 1).alias("misspelt"),
        (col("department_level") == 0).alias("same_department"),
        (col("job_level") == 0).alias("same_job"),
        "days_apart",
        "probability",
    )


def _read_all_hires(warehouse: Warehouse) -> DataFrame:
    """Read all stored and incoming hires. ``row`` is the id for stored hires and a surrogate key for the rest."""
    default_position = lit(1).cast("long")
    lines = parse_lines(
        parse_archived_lines(warehouse.read(UPLOADS).filter(is_routed_to(HIRES)))
    )
    sources = {
        HIRES: (warehouse.read(HIRES), "id", default_position),
        UPLOADS: (
            lines.filter(~is_header() & ~has_too_few_fields()),
            "upload_id",
            "line_no",
        ),
        FOLDER_FILES: (
            parse_usable_folder_hires(warehouse.read(FOLDER_FILES)),
            "file_id",
            "record_no",
        ),
        HIRE_BATCHES: (warehouse.read(HIRE_BATCHES), "batch_id", "row_no"),
        CREATE_REQUESTS: (
            warehouse.read(CREATE_REQUESTS)
            .filter(is_create_request_for(HIRES))
            .distinct(),
            "request_id",
            default_position,
        ),
    }
    hires = union_all(
        df.select(lit(source), item_id, position, *HIRE_VALUES).toDF(
            *_LINEAGE_COLUMNS, *HIRE_VALUES
        )
        for source, (df, item_id, position) in sources.items()
    )
    day = coalesce(unix_date(dates.utc_day(col("datetime"))), lit(_NULL_DAY_SENTINEL))
    is_stored = col("source") == HIRES
    row_id = when(is_stored, col("item_id")).otherwise(monotonically_increasing_id())
    derived_columns = {
        "row": row_id,
        "is_stored": is_stored,
        "key": name_key(col("name")),
        "day": day,
    }
    return hires.withColumns(derived_columns).drop("datetime")


def _generate_candidate_pairs(hires: DataFrame) -> DataFrame:
    """Compare each incoming hire with the stored hires nearest in time that have an exact or fuzzy name match."""
    stored, incoming = hires.filter("is_stored"), hires.filter(~col("is_stored"))
    name_variants = incoming.withColumn("key", explode(word_order_variants(col("key"))))
    misspellings = materialize_and_clean_up(
        partial(_find_misspellings, stored.unionByName(name_variants))
    )

    hashed_dfs = (
        df.withColumn("key", xxhash64("key"))
        for df in (stored, incoming, name_variants, misspellings)
    )
    stored, incoming, name_variants, misspellings = hashed_dfs
    fuzzy_queries = name_variants.join(misspellings, "key").withColumns(
        {"key": xxhash64("stored_key"), "name_level": lit(1)}
    )
    queries = incoming.withColumn("name_level", lit(0)).unionByName(
        settled(fuzzy_queries.drop("stored_key"))
    )
    return _compute_comparison_features(_match_nearest_in_time(queries, stored))


def _find_misspellings(hires: DataFrame) -> DataFrame:
    """Return ``(key, stored_key)`` for incoming and stored names one edit apart that share a department or job."""
    block_columns = ["shared_column", "shared_id"]
    names = hires.select(col("key").alias("text"), "is_stored", *ID_COLUMNS)
    names = settled(find_fuzzy_candidates(names, any_of=ID_COLUMNS, side="is_stored"))
    names_by_block = names.unpivot(
        ["text", "is_stored"], list(ID_COLUMNS), *block_columns
    )
    # The first pass keeps all names with a very common prefix or suffix. Filter them again per department or job.
    spellings = find_fuzzy_candidates(
        names_by_block.dropna(), block_columns, side="is_stored"
    ).groupBy(*block_columns, "text")
    spellings = spellings.agg(
        bool_or("is_stored").alias("stored"), (~bool_and("is_stored")).alias("incoming")
    )
    spellings = staged(spellings.withColumn("id", monotonically_increasing_id()))

    symmetric_pairs = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    incoming = spellings.filter("incoming").select(
        col("id").alias("a"), col("text").alias("key")
    )
    stored = spellings.filter("stored").select(
        col("id").alias("b"), col("text").alias("stored_key")
    )
    search_tasks = [
        partial(find_pairs, spellings, block_columns, col("incoming"))
        for find_pairs in (one_edit_pairs, swap_pairs)
    ]
    pairs = union_all(run_concurrently(hires.sparkSession, *search_tasks)).select(
        inline(symmetric_pairs)
    )
    return (
        pairs.join(incoming, "a")
        .join(stored, "b")
        .select("key", "stored_key")
        .distinct()
    )


def _match_nearest_in_time(queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair each query row with the previous and next stored hires with the same name key, as ``match``.

    The search runs under four blocking rules: name alone, and name plus department, job or both. Any other
    hire with that name matches on no more fields and is further away in time than one of these eight
    candidates, so the best match is found without generating all pairs for a common name.
    """
    combined = queries.unionByName(stored, allowMissingColumns=True)
    regular_rows, hot_key_rows = split_hot_keys(combined, col("key"), WINDOW_LIMIT)
    neighbours = _find_neighbours_by_name(regular_rows).unionByName(
        _find_neighbours_by_range(hot_key_rows)
    )
    return neighbours.withColumn("match", explode(array_distinct("flanks"))).dropna(
        subset="match"
    )


def _blocking_rules() -> list[tuple[Column, list[str]]]:
    """Return each blocking rule's eligibility condition and the columns it blocks on in addition to the name."""
    department_col, job_col = ID_COLUMNS
    return [
        (~col("name_level").eqNullSafe(1), []),
        (isnotnull(department_col), [department_col]),
        (isnotnull(job_col), [job_col]),
        (isnotnull(department_col) & isnotnull(job_col), [department_col, job_col]),
    ]


def _candidate_struct() -> Column:
    return when(col("is_stored"), struct("day", "row", *ID_COLUMNS))


def _find_neighbours_by_name(df: DataFrame) -> DataFrame:
    """Return query rows with their nearest same-name stored hires as ``flanks``. All rules share one shuffle by name."""
    name_window = Window.partitionBy("key")
    has_both_sides = bool_or("is_stored").over(name_window) & ~bool_and(
        "is_stored"
    ).over(name_window)
    matchable_rows = (
        df.withColumn("meets", has_both_sides)
        .filter("meets")
        .withColumn("candidate", _candidate_struct())
    )
    neighbour_exprs = []
    for condition, block_columns in _blocking_rules():
        block_window = Window.partitionBy("key", *block_columns).orderBy(*_TIME_ORDER)
        neighbour_exprs += [
            when(
                condition,
                expr(f"{offset_fn}(candidate) IGNORE NULLS").over(block_window),
            )
            for offset_fn in ("lag", "lead")
        ]
    return matchable_rows.select(
        *df.columns, array(*neighbour_exprs).alias("flanks")
    ).filter(~col("is_stored"))


def _find_neighbours_by_range(df: DataFrame) -> DataFrame:
    """Find the nearest stored hires for hot keys too large for one task, at the cost of several shuffles per rule."""
    stored = df.filter("is_stored")
    queries = df.filter(~col("is_stored"))
    matchable_rows = staged(
        semi_join(queries, stored, ["key"]).unionByName(
            semi_join(stored, queries, ["key"])
        )
    )
    rules = enumerate(_blocking_rules())
    block_keys = [
        when(condition, xxhash64(lit(rule_id), *block_columns))
        for rule_id, (condition, block_columns) in rules
    ]
    rows_by_block = matchable_rows.withColumn(
        "scope", explode(array(*block_keys))
    ).dropna(subset="scope")
    ordered_rows = OrderedRows.of(rows_by_block, _TIME_ORDER, group=["key", "scope"])
    neighbours = (
        ordered_rows.max_before("before", _candidate_struct())
        .min_after("after", _candidate_struct())
        .rows
    )
    return neighbours.select(
        *df.columns, array("before", "after").alias("flanks")
    ).filter(~col("is_stored"))


def _compute_comparison_features(pairs: DataFrame) -> DataFrame:
    days_apart = F.abs(
        nullif("day", lit(_NULL_DAY_SENTINEL))
        - nullif("match.day", lit(_NULL_DAY_SENTINEL))
    )
    date_level = coalesce(
        sum((days_apart > threshold).cast("int") for threshold in _DAY_THRESHOLDS),
        lit(len(_DAY_THRESHOLDS)),
    )
    return pairs.select(
        "row",
        col("match.row").alias("stored_id"),
        days_apart.alias("days_apart"),
        "name_level",
        when(col("department_id") == col("match.department_id"), 0)
        .otherwise(1)
        .alias("department_level"),
        when(col("job_id") == col("match.job_id"), 0).otherwise(1).alias("job_level"),
        date_level.alias("date_level"),
    ).distinct()
