"""Reports over the member-profile put log (``kv_puts``).

A put is valid when its item parses as a JSON object whose ``Id`` carries tag ``S``. Rows repeated
with one ``put_id`` are copies and count once. The table state is, per (table_name, Id), the item
of the valid put with the largest ``put_id``; a put replaces the whole item.

The test account takes a large share of all puts, so nothing here sends one key's puts to one
task: the state is a ``max`` aggregate, and put-to-put comparisons use the chunked
previous-row operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.items import (
    EXPECTED_TAGS,
    attribute_text,
    canonical_json,
    parse_item,
    whole_number,
)
from landfall.functions.text import trim_spaces
from landfall.operators.keyed import previous_in_sequence, rank_in_sequence
from landfall.session import checkpointed, fresh_dir, load_table
from landfall.sources.items import invalid_puts, item_state, parsed_puts, valid_puts

PROFILE_TABLE = "member-profile"
SNAPSHOT_CUTOFF = "2019-05-16 00:00:00"
PARSED_ATTRIBUTES = ["Id", "Column1", "Column2", "Column3", "points"]


def _duck_attr(a: str, item: str = "item") -> str:
    """DuckDB: text inside attribute ``a``'s tag, whatever the tag."""
    return f"json_extract_string({item}, '$.{a}.' || json_keys(json_extract({item}, '$.{a}'))[1])"


# DuckDB statement of the put-log rules, shared by the statements below.
PUTS_CTE = """
WITH p AS (SELECT DISTINCT * FROM kv_puts),
o AS (SELECT *, CASE WHEN json_valid(item) THEN json_type(item) = 'OBJECT' ELSE false END AS is_obj FROM p),
v AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(item, '$.Id.S') END AS Id FROM o),
valid AS (SELECT * FROM v WHERE Id IS NOT NULL),
state AS (SELECT * FROM valid WHERE table_name = 'member-profile'
          QUALIFY row_number() OVER (PARTITION BY Id ORDER BY put_id DESC) = 1)
"""


def profile_state(kv_puts: DataFrame) -> DataFrame:
    """Current member-profile items: ``table_name, Id, put_id, put_at, item, parsed``."""
    return item_state(kv_puts, PROFILE_TABLE).withColumn("parsed", parse_item(F.col("item")))


def distinct_profile_ids(kv_puts: DataFrame) -> DataFrame:
    return valid_puts(kv_puts).select("table_name", "Id").distinct()


DISTINCT_PROFILE_IDS_SQL = PUTS_CTE + "SELECT DISTINCT table_name, Id FROM valid"


def parse_profile_items(kv_puts: DataFrame) -> DataFrame:
    """One row per put: its key and main attributes as plain text, and whether it is valid."""
    p = parsed_puts(kv_puts)
    cols = [F.when(F.col("valid"), attribute_text(F.col("parsed"), a)).alias(a) for a in PARSED_ATTRIBUTES]
    return p.select("put_id", "table_name", *cols, "valid").distinct()


PARSE_PROFILE_ITEMS_SQL = PUTS_CTE + "SELECT put_id, table_name, " + ", ".join(
    f"CASE WHEN Id IS NOT NULL THEN {_duck_attr(a)} END AS {a}" for a in PARSED_ATTRIBUTES
) + ", Id IS NOT NULL AS valid FROM v"


def kv_item_validation(kv_puts: DataFrame) -> DataFrame:
    """Problems of logged items: ``invalid_json``, ``missing_id``, and ``unexpected_tag`` once per
    attribute whose tag is not the expected one (or whose name is unknown)."""
    p = parsed_puts(kv_puts)
    whole = p.where(~F.col("valid")).select(
        "put_id",
        "Id",
        F.when(F.col("parsed").isNull(), "invalid_json").otherwise("missing_id").alias("problem"),
        F.lit(None).cast("string").alias("attribute"),
    )
    expected = F.create_map(
        *[x for name, tags in EXPECTED_TAGS.items() for x in (F.lit(name), F.array(*[F.lit(t) for t in tags]))]
    )
    attrs = p.where(F.col("parsed").isNotNull()).select(
        "put_id", "Id", F.explode(F.col("parsed")).alias("attribute", "tags")
    )
    allowed = F.try_element_at(expected, F.col("attribute"))
    tag = F.get(F.map_keys("tags"), 0)
    odd = attrs.where(
        allowed.isNull() | tag.isNull() | ~F.array_contains(allowed, tag) | (F.size("tags") != 1)
    ).select("put_id", "Id", F.lit("unexpected_tag").alias("problem"), "attribute")
    return whole.unionByName(odd).distinct()


def check_items(kv_puts: DataFrame, report: str, quarantine: str, *, fail: bool = False) -> DataFrame:
    """Write the problems of logged items to ``report`` and the puts that have them to ``quarantine``,
    both new folders. With ``fail``, any problem then stops the load. Returns the report."""
    spark = kv_puts.sparkSession
    kv_item_validation(kv_puts).write.parquet(report)
    problems = spark.read.parquet(report)
    kv_puts.join(problems.select("put_id").distinct(), "put_id", "left_semi").write.parquet(quarantine)
    if fail and not problems.isEmpty():
        raise ValueError(f"items with problems, listed in {report}")
    return problems


def _duck_expected_tags() -> str:
    pairs = [f"('{a}', '{t}')" for a, tags in EXPECTED_TAGS.items() for t in tags]
    return "(VALUES " + ", ".join(pairs) + ") e(attribute, tag)"


KV_ITEM_VALIDATION_SQL = PUTS_CTE + f"""
, objs AS (SELECT put_id, Id, item FROM v WHERE is_obj),
attrs AS (SELECT put_id, Id, unnest(json_keys(item)) AS attribute, item FROM objs),
tagged AS (SELECT put_id, Id, attribute, json_keys(json_extract(item, '$."' || attribute || '"')) AS tags FROM attrs)
SELECT put_id, Id, CASE WHEN NOT is_obj THEN 'invalid_json' ELSE 'missing_id' END AS problem, CAST(NULL AS VARCHAR) AS attribute
FROM v WHERE Id IS NULL
UNION ALL
SELECT put_id, Id, 'unexpected_tag', attribute FROM tagged t
WHERE len(tags) <> 1 OR NOT EXISTS (SELECT 1 FROM {_duck_expected_tags()}
                                    WHERE e.attribute = t.attribute AND e.tag = t.tags[1])"""


def kv_item_history(kv_puts: DataFrame) -> DataFrame:
    """Per (table_name, Id): puts, first and last put time, and how many distinct attribute sets
    its valid puts had. Invalid puts are counted under a null Id."""
    p = parsed_puts(kv_puts)
    key_set = F.when(F.col("valid"), F.array_sort(F.map_keys("parsed"))).alias("attributes")
    puts = p.select("put_id", "put_at", "table_name", F.when(F.col("valid"), F.col("Id")).alias("Id"), key_set).distinct()
    return puts.groupBy("table_name", "Id").agg(
        F.count(F.lit(1)).alias("puts"),
        F.min("put_at").alias("first_put_at"),
        F.max("put_at").alias("last_put_at"),
        F.countDistinct("attributes").alias("attribute_sets"),
    )


KV_ITEM_HISTORY_SQL = PUTS_CTE + """
SELECT table_name, Id, count(DISTINCT put_id) AS puts, min(put_at) AS first_put_at, max(put_at) AS last_put_at,
       count(DISTINCT CASE WHEN Id IS NOT NULL THEN list_sort(json_keys(item)) END) AS attribute_sets
FROM v GROUP BY table_name, Id"""


HISTORY_ATTRIBUTES = ["Column1", "Column2", "Column3", "points", "active"]


def member_profile_history(kv_puts: DataFrame) -> DataFrame:
    """A slowly changing dimension of the member-profile items: one row for each valid put, with its
    ``version`` within the Id and the period ``valid_from`` to ``valid_to`` in which it was the item.

    A put replaces the whole item, so an attribute that it lacks is null. The next version is found by
    a join on (Id, version), which spreads an Id with very many puts over all tasks.
    """
    texts = [attribute_text(F.col("parsed"), a).alias(a) for a in HISTORY_ATTRIBUTES]
    puts = valid_puts(kv_puts).where(F.col("table_name") == PROFILE_TABLE).select("Id", "put_id", "put_at", *texts).distinct()
    chunk = F.floor(F.col("put_id") / (1 << 20))
    ranked = rank_in_sequence(checkpointed(puts), ["Id"], [F.col("put_id")], chunk, rank_col="version")
    then = ranked.select("Id", (F.col("version") - 1).alias("version"), F.col("put_at").alias("valid_to"), F.lit(True).alias("later"))
    return ranked.join(then, ["Id", "version"], "left").select(
        "Id", F.col("version").cast("bigint").alias("version"), "put_id", F.col("put_at").alias("valid_from"), "valid_to",
        F.col("later").isNull().alias("is_current"), *HISTORY_ATTRIBUTES,
    )


MEMBER_PROFILE_HISTORY_SQL = PUTS_CTE + f"""
SELECT Id, row_number() OVER w AS version, put_id, put_at AS valid_from, lead(put_at) OVER w AS valid_to,
       lead(put_id) OVER w IS NULL AS is_current, {", ".join(f"{_duck_attr(a)} AS {a}" for a in HISTORY_ATTRIBUTES)}
FROM valid WHERE table_name = 'member-profile' WINDOW w AS (PARTITION BY Id ORDER BY put_id)"""


def run_member_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dimension, and beside it the invalid puts; returns the dimension as written."""
    work, puts = fresh_dir(spark, "profile-history"), load_table(spark, tables_dir, "kv_puts")
    invalid_puts(puts).write.parquet(f"{work}/invalid_puts")
    member_profile_history(puts).write.parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def kv_attribute_inventory(kv_puts: DataFrame) -> DataFrame:
    state = profile_state(kv_puts)
    total = state.agg(F.count(F.lit(1)).alias("_ids"))
    pairs = state.select("Id", F.explode("parsed").alias("attribute", "tags")).select(
        "attribute", F.explode(F.map_keys("tags")).alias("tag")
    )
    counts = pairs.groupBy("attribute", "tag").agg(F.count(F.lit(1)).alias("items"))
    # ``total`` is one row, so joining it is a broadcast of a known, tiny size.
    return counts.crossJoin(F.broadcast(total)).select(
        "attribute", "tag", "items", (F.col("items") / F.col("_ids")).alias("share")
    )


KV_ATTRIBUTE_INVENTORY_SQL = PUTS_CTE + """
, a AS (SELECT Id, unnest(json_keys(item)) AS attribute, item FROM state),
t AS (SELECT attribute, unnest(json_keys(json_extract(item, '$."' || attribute || '"'))) AS tag FROM a)
SELECT attribute, tag, count(*) AS items, count(*) / (SELECT count(*) FROM state) AS share
FROM t GROUP BY attribute, tag"""


def _with_previous(valid: DataFrame) -> DataFrame:
    """Each valid put with ``prev_put_id``: the key's previous valid put (null for its first)."""
    return previous_in_sequence(valid, ["table_name", "Id"], "put_id", prev_col="prev_put_id")


def kv_attribute_drops(kv_puts: DataFrame) -> DataFrame:
    """Attributes a put removed: present in the key's previous valid put, absent from this one."""
    # Parsed once and checkpointed: the lookup below reads it three times.
    keys = F.map_keys("parsed").alias("keys")
    valid = checkpointed(valid_puts(kv_puts).select("table_name", "Id", "put_id", keys).distinct())
    linked = _with_previous(valid).where(F.col("prev_put_id").isNotNull())
    prev = valid.select(F.col("put_id").alias("prev_put_id"), F.col("keys").alias("prev_keys"))
    joined = linked.join(prev, "prev_put_id")
    return joined.select(
        "table_name", "Id", "put_id", F.explode(F.array_except("prev_keys", "keys")).alias("attribute"), "prev_put_id"
    )


KV_ATTRIBUTE_DROPS_SQL = PUTS_CTE + """
, seq AS (SELECT table_name, Id, put_id, json_keys(item) AS keys,
                 lag(put_id) OVER (PARTITION BY table_name, Id ORDER BY put_id) AS prev_put_id,
                 lag(json_keys(item)) OVER (PARTITION BY table_name, Id ORDER BY put_id) AS prev_keys
          FROM valid)
SELECT table_name, Id, put_id, attribute, prev_put_id
FROM (SELECT *, unnest(prev_keys) AS attribute FROM seq WHERE prev_put_id IS NOT NULL)
WHERE NOT list_contains(keys, attribute)"""


def kv_snapshot_diff(kv_puts: DataFrame, *, cutoff: str = SNAPSHOT_CUTOFF) -> DataFrame:
    """Member-profile items that differ between the state at ``cutoff`` and the final state,
    compared as parsed JSON (key order, spacing and escape style do not count)."""
    puts = kv_puts.where(F.col("table_name") == PROFILE_TABLE)
    new = item_state(puts, PROFILE_TABLE).select("Id", F.col("put_id").alias("new_put_id"), F.col("item").alias("new_item"))
    old_puts = puts.where(F.col("put_at") < F.lit(cutoff).cast("timestamp_ntz"))
    old = item_state(old_puts, PROFILE_TABLE).select("Id", F.col("put_id").alias("old_put_id"), F.col("item").alias("old_item"))
    joined = new.join(old, "Id", "left")
    change = F.when(F.col("old_put_id").isNull(), "added").when(
        ~canonical_json(F.col("new_item")).eqNullSafe(canonical_json(F.col("old_item"))), "changed"
    )
    return joined.select("Id", change.alias("change"), "old_put_id", "new_put_id").where(F.col("change").isNotNull())


KV_SNAPSHOT_DIFF_SQL = PUTS_CTE + """
, old AS (SELECT * FROM valid WHERE table_name = 'member-profile' AND put_at < TIMESTAMP '2019-05-16 00:00:00'
          QUALIFY row_number() OVER (PARTITION BY Id ORDER BY put_id DESC) = 1)
SELECT n.Id, CASE WHEN o.put_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.put_id AS old_put_id, n.put_id AS new_put_id
FROM state n LEFT JOIN old o USING (Id)
WHERE o.put_id IS NULL OR CAST(json(n.item) AS JSON) <> CAST(json(o.item) AS JSON)"""


def points_by_rank(kv_puts: DataFrame) -> DataFrame:
    state = profile_state(kv_puts).select(
        attribute_text(F.col("parsed"), "Column3").alias("rank"),
        whole_number(attribute_text(F.col("parsed"), "points")).alias("points"),
    )
    g = state.groupBy("rank").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("points").alias("with_points"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("total_points"),
    )
    return g.withColumn(
        "avg_points", F.when(F.col("with_points") > 0, F.col("total_points") / F.col("with_points"))
    )


POINTS_BY_RANK_SQL = PUTS_CTE + f"""
, s AS (SELECT {_duck_attr('Column3')} AS rank,
               CASE WHEN regexp_full_match(trim({_duck_attr('points')}), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim({_duck_attr('points')}) AS BIGINT) END AS points FROM state)
SELECT rank, count(*) AS members, count(points) AS with_points, CAST(coalesce(sum(points), 0) AS BIGINT) AS total_points,
       CASE WHEN count(points) > 0 THEN coalesce(sum(points), 0) / count(points) END AS avg_points
FROM s GROUP BY rank"""


def profile_vs_roster(kv_puts: DataFrame, member_roster: DataFrame) -> DataFrame:
    """Findings per id: ``not_in_roster``, ``name_mismatch`` (names compared with edge spaces,
    including U+3000, trimmed) or ``no_profile`` (an active member without a profile item)."""
    state = profile_state(kv_puts).select(
        F.col("Id").alias("id"), attribute_text(F.col("parsed"), "Column1").alias("p_name"), F.lit(True).alias("in_state")
    )
    roster = member_roster.select("id", F.col("name").alias("r_name"), "status", F.lit(True).alias("in_roster"))
    both = state.join(roster, "id", "full_outer")
    finding = (
        F.when(F.col("in_roster").isNull(), "not_in_roster")
        .when(F.col("in_state").isNull() & (F.col("status") == "active"), "no_profile")
        .when(
            F.col("in_state") & F.col("p_name").isNotNull() & (trim_spaces(F.col("p_name")) != trim_spaces(F.col("r_name"))),
            "name_mismatch",
        )
    )
    return both.select("id", finding.alias("finding")).where(F.col("finding").isNotNull())


def _duck_trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s　]+|[\\s　]+$', '', 'g')"


PROFILE_VS_ROSTER_SQL = PUTS_CTE + f"""
, s AS (SELECT Id AS id, {_duck_attr('Column1')} AS p_name FROM state)
SELECT s.id, 'not_in_roster' AS finding FROM s WHERE s.id NOT IN (SELECT id FROM member_roster)
UNION ALL
SELECT s.id, 'name_mismatch' FROM s JOIN member_roster r ON r.id = s.id
WHERE s.p_name IS NOT NULL AND {_duck_trim('s.p_name')} <> {_duck_trim('r.name')}
UNION ALL
SELECT r.id, 'no_profile' FROM member_roster r WHERE r.status = 'active' AND r.id NOT IN (SELECT id FROM s)"""


def rank_transitions(kv_puts: DataFrame) -> DataFrame:
    ranks = (
        valid_puts(kv_puts)
        .where(F.col("table_name") == PROFILE_TABLE)
        .select(
            "table_name",
            "Id",
            "put_id",
            F.coalesce(attribute_text(F.col("parsed"), "Column3"), F.lit("(none)")).alias("rank"),
        )
        .distinct()
    )
    valid = checkpointed(ranks)
    linked = _with_previous(valid).where(F.col("prev_put_id").isNotNull())
    prev = valid.select(F.col("put_id").alias("prev_put_id"), F.col("rank").alias("from_rank"))
    pairs = linked.join(prev, "prev_put_id").select("Id", "from_rank", F.col("rank").alias("to_rank"))
    return pairs.groupBy("from_rank", "to_rank").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("Id").alias("members")
    )


RANK_TRANSITIONS_SQL = PUTS_CTE + f"""
, r AS (SELECT Id, put_id, coalesce({_duck_attr('Column3')}, '(none)') AS rank FROM valid
        WHERE table_name = 'member-profile'),
pairs AS (SELECT Id, lag(rank) OVER (PARTITION BY Id ORDER BY put_id) AS from_rank, rank AS to_rank,
                 row_number() OVER (PARTITION BY Id ORDER BY put_id) AS n FROM r)
SELECT from_rank, to_rank, count(*) AS transitions, count(DISTINCT Id) AS members
FROM pairs WHERE n > 1 GROUP BY from_rank, to_rank"""


def heavy_hitter_profile_ids(kv_puts: DataFrame, *, min_share: float = 0.01) -> DataFrame:
    """Ids that receive at least ``min_share`` of all valid puts, with their put counts. Counts are
    exact: a partial count per task, one exchange, and a one-row total."""
    valid = valid_puts(kv_puts).select("put_id", "Id").distinct()
    per_id = valid.groupBy("Id").agg(F.count(F.lit(1)).alias("approx_puts"))
    total = valid.agg(F.count(F.lit(1)).alias("_all"))
    return (
        per_id.crossJoin(F.broadcast(total))
        .where(F.col("approx_puts") >= F.lit(min_share) * F.col("_all"))
        .select("Id", "approx_puts")
    )


HEAVY_HITTER_PROFILE_IDS_SQL = PUTS_CTE + """
SELECT Id, count(*) AS approx_puts FROM valid GROUP BY Id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM valid)"""


def approx_distinct_members_per_day(kv_puts: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Puts and estimated distinct Ids per (table_name, day), from HyperLogLog++ sketches that
    merge across tasks (relative standard deviation ``rsd``)."""
    valid = valid_puts(kv_puts).select("put_id", "put_at", "table_name", "Id").distinct()
    return valid.groupBy("table_name", F.to_date("put_at").alias("day")).agg(
        F.count(F.lit(1)).alias("puts"), F.approx_count_distinct("Id", rsd).alias("approx_ids")
    )


def member_profile_v2_mapping(kv_puts: DataFrame, mapping_rules: DataFrame) -> DataFrame:
    from landfall.operators.mapping import apply_mapping, mappings_from_rules
    from landfall.sources.items import scan_items

    rules = mappings_from_rules(mapping_rules, "export-member-profile-v2")
    state = item_state(kv_puts, PROFILE_TABLE)
    items = scan_items(state, [r[0] for r in rules])
    # A member id is digits alone; signs and padding do not make a number of it.
    return apply_mapping(items.withColumn("Id", F.when(F.col("Id").rlike(r"^[0-9]+\z"), F.col("Id"))), rules)


MEMBER_PROFILE_V2_MAPPING_SQL = PUTS_CTE + f"""
SELECT CASE WHEN regexp_full_match(Id, '[0-9]+') THEN TRY_CAST(Id AS BIGINT) END AS member_id,
       {_duck_attr('Column1')} AS name, {_duck_attr('Column3')} AS rank,
       CASE WHEN regexp_full_match(trim({_duck_attr('points')}), '[+-]?[0-9]+')
            THEN TRY_CAST(trim({_duck_attr('points')}) AS BIGINT) END AS points,
       CASE {_duck_attr('active')} WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
       CAST(NULL AS VARCHAR) AS lost_attr
FROM state"""


def run_distinct_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_profile_ids(load_table(spark, tables_dir, "kv_puts"))


def run_parse_profile_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_profile_items(load_table(spark, tables_dir, "kv_puts"))


def run_kv_item_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "item-check")
    return check_items(load_table(spark, tables_dir, "kv_puts"), f"{work}/problems", f"{work}/quarantine")


def run_kv_item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_item_history(load_table(spark, tables_dir, "kv_puts"))


def run_kv_attribute_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_attribute_inventory(load_table(spark, tables_dir, "kv_puts"))


def run_kv_attribute_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_attribute_drops(load_table(spark, tables_dir, "kv_puts"))


def run_kv_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_snapshot_diff(load_table(spark, tables_dir, "kv_puts"))


def run_points_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_by_rank(load_table(spark, tables_dir, "kv_puts"))


def run_profile_vs_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_vs_roster(load_table(spark, tables_dir, "kv_puts"), load_table(spark, tables_dir, "member_roster"))


def run_rank_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_transitions(load_table(spark, tables_dir, "kv_puts"))


def run_heavy_hitter_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_profile_ids(load_table(spark, tables_dir, "kv_puts"))


def run_approx_distinct_members_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_members_per_day(load_table(spark, tables_dir, "kv_puts"))


def run_member_profile_v2_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_profile_v2_mapping(load_table(spark, tables_dir, "kv_puts"), load_table(spark, tables_dir, "mapping_rules"))
