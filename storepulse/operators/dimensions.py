"""Set-based maintenance of the store and manager dimensions, and their data-quality checks.

Each job takes a table of changes and returns the new dimension plus the rows
it rejected, instead of one write per request.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.sequence import dense_ids
from storepulse.functions.text import strip_ws
from storepulse.sources.tables import SCHEMAS, fill_evolved

REGISTRY_ACTIONS = ("inserted", "updated", "ignored", "skipped")
STORE_FIELDS = ("store_name", "base_url", "email", "secret", "manager_id", "active", "sales_goal", "revenue_goal")
MANAGER_FIELDS = ("manager_name", "email")


def _nonempty(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit("")) != F.lit(""), c)


def active_registry(entries: DataFrame) -> DataFrame:
    """Registry entries whose active flag is true or missing (NULL)."""
    return entries.where(F.coalesce(F.col("ativa"), F.lit(True)))


def registry_actions(entries: DataFrame, stores: DataFrame) -> DataFrame:
    """The action each active registry entry takes against the store dimension, in file order.

    ``entries`` carries an ``_order`` column (file order). Per trimmed name: the
    first entry of an unknown name inserts a store; the first entry with a secret
    fills a store that has none (an existing one, or one inserted without a
    secret); blank names are skipped; everything else is ignored.
    """
    rows = active_registry(entries).withColumn("name", strip_ws(F.col("nome")))
    named = rows.where(F.coalesce(F.col("name"), F.lit("")) != F.lit(""))
    existing = (stores.groupBy("store_name")
                .agg(F.min(F.struct("store_id", "secret")).alias("_s"))
                .select(F.col("store_name").alias("name"), F.col("_s.store_id").alias("store_id"),
                        F.col("_s.secret").alias("_old_secret")))
    per_name = named.groupBy("name").agg(
        F.min("_order").alias("_first"),
        F.min_by(_nonempty(F.col("senha")).isNull(), F.col("_order")).alias("_first_blank_secret"),
        F.min(F.when(_nonempty(F.col("senha")).isNotNull(), F.col("_order"))).alias("_first_secret"))
    tagged = named.join(per_name, "name").join(existing, "name", "left")
    is_new = F.col("store_id").isNull()
    fills = (is_new & F.col("_first_blank_secret")) | (~is_new & F.col("_old_secret").isNull())
    action = (F.when(is_new & (F.col("_order") == F.col("_first")), F.lit("inserted"))
              .when(fills & (F.col("_order") == F.col("_first_secret")), F.lit("updated"))
              .otherwise(F.lit("ignored")))
    skipped = rows.where(F.coalesce(F.col("name"), F.lit("")) == F.lit("")).withColumn("action", F.lit("skipped"))
    return (tagged.withColumn("action", action).select(*entries.columns, "name", "store_id", "action")
            .unionByName(skipped.select(*entries.columns, "name", F.lit(None).cast("bigint").alias("store_id"),
                                        "action")))


def registry_counts(actions: DataFrame) -> DataFrame:
    """One row per action kind with its number of entries, 0 included."""
    kinds = actions.sparkSession.createDataFrame([(a,) for a in REGISTRY_ACTIONS], "action string")
    counts = actions.groupBy("action").agg(F.count(F.lit(1)).alias("entries"))
    return (kinds.join(counts, "action", "left")
            .select("action", F.coalesce("entries", F.lit(0).cast("bigint")).alias("entries")))


def merged_stores(actions: DataFrame, stores: DataFrame, created_at: Column) -> DataFrame:
    """The store dimension after a registry merge: filled secrets and URLs, then new stores."""
    url = F.coalesce(_nonempty(F.col("url")), _nonempty(F.col("url_base")), F.lit(""))
    updates = (actions.where(F.col("action") == "updated")
               .select("name", F.col("store_id").alias("_sid"), _nonempty(F.col("senha")).alias("_new_secret"),
                       url.alias("_new_url")))
    inserts = actions.where(F.col("action") == "inserted").select(
        F.col("name").alias("store_name"), url.alias("base_url"), F.coalesce("email", F.lit("")).alias("email"),
        _nonempty(F.col("senha")).alias("secret"), F.col("_order"))
    base = F.coalesce(stores.select(F.max("store_id")).scalar(), F.lit(0).cast("bigint"))
    new = dense_ids(inserts, ["_order"], base, "store_id")
    new = new.select("store_id", "store_name", "base_url", "email", "secret",
                     F.lit(None).cast("bigint").alias("manager_id"), F.lit(True).alias("active"),
                     created_at.alias("created_at"), F.lit(None).cast("bigint").alias("sales_goal"),
                     F.lit(None).cast("decimal(12,2)").alias("revenue_goal"))
    dim = stores.select(*SCHEMAS["stores"].fieldNames()).unionByName(new)
    # An update of an existing store carries its id; one of a store inserted in this run matches by name.
    by_id = updates.where(F.col("_sid").isNotNull()).drop("name")
    by_name = updates.where(F.col("_sid").isNull()).drop("_sid")
    fresh_ids = new.select(F.col("store_name").alias("name"), F.col("store_id").alias("_sid"))
    by_name = by_name.join(fresh_ids, "name").drop("name")
    upd = by_id.unionByName(by_name)
    out = dim.join(upd, dim["store_id"] == upd["_sid"], "left")
    empty_url = F.coalesce(F.col("base_url"), F.lit("")) == F.lit("")
    return out.select(
        "store_id", "store_name",
        F.when(F.col("_sid").isNotNull() & empty_url, F.col("_new_url")).otherwise(F.col("base_url")).alias("base_url"),
        "email", F.coalesce(F.col("_new_secret"), F.col("secret")).alias("secret"),
        "manager_id", "active", "created_at", "sales_goal", "revenue_goal")


def patch_entities(dim: DataFrame, patches: DataFrame, key: str, fields: tuple[str, ...],
                   ignore_empty: tuple[str, ...] = (), order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """(new dimension, rejected patches): per entity and field, the last non-NULL value by ``order`` wins.

    NULL means "keep", so no field can be cleared; an empty text in an
    ``ignore_empty`` field is ignored too (a blank password changes nothing).
    Patches for unknown ids are rejected with the reason ``unknown id``. The
    patches are reduced to one row per entity before they meet the dimension.
    """
    known = dim.select(key)
    rejected = (patches.join(known, key, "left_anti")
                .select(key, order, F.lit("unknown id").alias("reason")))
    valid = patches.join(known, key, "left_semi")
    latest = []
    for f in fields:
        present = F.col(f).isNotNull() & (F.col(f) != F.lit("") if f in ignore_empty else F.lit(True))
        latest.append(F.max_by(F.col(f), F.when(present, F.col(order))).alias(f"_p_{f}"))
    per_entity = valid.groupBy(key).agg(*latest)
    joined = dim.join(per_entity, key, "left")
    cols = [F.coalesce(F.col(f"_p_{f}"), F.col(f)).alias(f) if f in fields else F.col(f) for f in dim.columns]
    return joined.select(*cols), rejected


def patch_stores(stores: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new store dimension, rejected patches): per store and field, the last non-NULL value by seq wins.

    An empty secret is ignored and no field can be cleared; patches for unknown
    store ids are rejected with the reason ``unknown id``.
    """
    return patch_entities(stores, patches, "store_id", STORE_FIELDS, ignore_empty=("secret",))


def patch_managers(managers: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new manager dimension, rejected patches): name and email by last non-NULL value per manager."""
    return patch_entities(managers, patches, "manager_id", MANAGER_FIELDS)


def insert_entities(dim: DataFrame, new_rows: DataFrame, key: str, defaults: dict[str, Column],
                    unique: tuple[str, ...] = (), order: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(new dimension, rejected rows): add rows with defaults and fresh ids above the existing ones.

    Columns of the dimension missing from ``new_rows`` take ``defaults`` (NULL
    when none is given); ``defaults`` also override what the rows carry, as
    for flags a caller may not set. With ``unique``, a row whose values are
    already present, on any row active or not, is rejected with ``already
    present``, and a value repeated within the batch is kept once (first by
    ``order``), the others rejected with ``repeated``. Ids are dense, ordered
    by ``order`` (``unique`` when not given) and assigned without a global sort.
    """
    order = tuple(order) or tuple(unique) or tuple(c for c in new_rows.columns if c != key)
    types = {f.name: f.dataType for f in dim.schema.fields}
    cols = []
    for c in dim.columns:
        if c == key:
            continue
        if c in defaults:
            cols.append(defaults[c].cast(types[c]).alias(c))
        elif c in new_rows.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    rows = new_rows.select(*cols, *[F.col(o).alias(f"_o_{o}") for o in order if o not in dim.columns])
    order_cols = [o if o in dim.columns else f"_o_{o}" for o in order]
    rejected_parts = []
    if unique:
        present = dim.select(*unique).distinct()
        rejected_parts.append(rows.join(present, list(unique), "left_semi")
                              .withColumn("reason", F.lit("already present")))
        rows = rows.join(present, list(unique), "left_anti")
        first = rows.groupBy(*unique).agg(F.min(F.struct(*order_cols)).alias("_first"))
        rows = rows.join(first, list(unique)).withColumn("_is_first", F.struct(*order_cols) == F.col("_first"))
        rejected_parts.append(rows.where(~F.col("_is_first")).drop("_first", "_is_first")
                              .withColumn("reason", F.lit("repeated")))
        rows = rows.where(F.col("_is_first")).drop("_first", "_is_first")
    base = F.coalesce(dim.select(F.max(key)).scalar(), F.lit(0).cast("bigint"))
    added = dense_ids(rows, order_cols, base, key)
    new_dim = dim.unionByName(added.select(*dim.columns))
    reject_cols = [c for c in dim.columns if c != key] + ["reason"]
    rejected = (rejected_parts[0].select(*reject_cols).unionByName(rejected_parts[1].select(*reject_cols))
                if rejected_parts else
                rows.limit(0).withColumn("reason", F.lit(None).cast("string")).select(*reject_cols))
    return new_dim, rejected


def insert_managers(managers: DataFrame, new_rows: DataFrame, created_at: Column) -> tuple[DataFrame, DataFrame]:
    """Add managers (name, email): never admins, active, unique email even against inactive managers."""
    defaults = {"is_admin": F.lit(False), "active": F.lit(True), "created_at": created_at}
    return insert_entities(managers, new_rows, "manager_id", defaults, unique=("email",),
                           order=("email", "manager_name"))


def insert_stores(stores: DataFrame, new_rows: DataFrame, created_at: Column) -> tuple[DataFrame, DataFrame]:
    """Add stores (name, base_url, email, secret, manager_id): active, no goals, fresh ids."""
    defaults = {"active": F.lit(True), "created_at": created_at}
    return insert_entities(stores, new_rows, "store_id", defaults,
                           order=("store_name", "email", "base_url"))


def deactivate_entities(dim: DataFrame, requests: DataFrame, key: str, flag: str = "active",
                        actor: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(new dimension, rejected requests): soft delete, so history and references stay.

    ``requests`` holds the ids to deactivate (column ``key``) and, with
    ``actor``, the id of who asks: nobody deactivates their own row (reason
    ``own row``). Unknown ids are rejected with ``unknown id``. A deactivated
    manager's stores keep their owner id.
    """
    known = dim.select(key)
    cols = [key] + ([actor] if actor else [])
    asked = requests.select(*cols)
    unknown = asked.join(known, key, "left_anti").withColumn("reason", F.lit("unknown id"))
    valid = asked.join(known, key, "left_semi")
    parts = [unknown]
    if actor:
        own = F.coalesce(F.col(actor) == F.col(key), F.lit(False))
        parts.append(valid.where(own).withColumn("reason", F.lit("own row")))
        valid = valid.where(~own)
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    hit = valid.select(key).distinct().withColumn("_off", F.lit(True))
    new_dim = (dim.join(hit, key, "left")
               .select(*[F.when(F.col("_off"), F.lit(False)).otherwise(F.col(flag)).alias(flag) if c == flag
                         else F.col(c) for c in dim.columns]))
    return new_dim, rejected


# Declared limits of the stored tables.
PRIMARY_KEYS = {
    "managers": ("manager_id",),
    "stores": ("store_id",),
    "snapshots": ("snapshot_id",),
    "snapshot_channels": ("snapshot_id", "channel"),
}
NOT_NULL = {
    "managers": ("manager_id", "manager_name", "email", "is_admin"),
    "stores": ("store_id", "store_name", "base_url", "email"),
    "snapshots": ("snapshot_id", "store_id", "period_start", "period_end", "goal_met"),
    "snapshot_channels": ("snapshot_id", "channel", "sales", "revenue"),
}
MAX_LENGTH = {
    "managers": (("manager_name", 120), ("email", 120)),
    "stores": (("store_name", 120), ("email", 120), ("base_url", 255)),
    "snapshot_channels": (("channel", 80),),
}
NON_NEGATIVE = {
    "stores": ("sales_goal", "revenue_goal"),
    "snapshots": ("google_contacts", "meta_contacts", "group_contacts", "contacts", "sales", "revenue"),
    "snapshot_channels": ("contacts", "sales", "revenue"),
}
LEVELS = ("verde", "amarelo", "vermelho")


def _row_key(table: str) -> Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in PRIMARY_KEYS[table]])


def _violation(df: DataFrame, table: str, rule: str, column: str, key: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     key.alias("row_key"))


def _row_rules(df: DataFrame, table: str) -> list[Column]:
    """Per-row checks of one table as (rule, column) structs, NULL where the row passes."""
    def hit(cond: Column, rule: str, column: str) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))

    checks = [hit(F.col(c).isNull(), "not_null", c) for c in NOT_NULL.get(table, ())]
    checks += [hit(F.length(c) > n, "length", c) for c, n in MAX_LENGTH.get(table, ())]
    checks += [hit(F.col(c) < 0, "non_negative", c) for c in NON_NEGATIVE.get(table, ())]
    if table == "snapshots" and "level" in df.columns:
        checks.append(hit(F.col("level").isNotNull() & ~F.col("level").isin(*LEVELS), "domain", "level"))
    return checks


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violation of a declared constraint; clean tables give no rows.

    Later schema versions' defaults are applied first, as the database fills them
    into older rows when the column is added. Each table is read once for all
    per-row rules (the failed rules of a row are exploded from one array), once
    for its primary key and once per foreign key it holds.
    """
    tables = {name: fill_evolved(df, name) for name, df in tables.items()}
    parts: list[DataFrame] = []
    for table, keys in PRIMARY_KEYS.items():
        df = tables[table]
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(_violation(dup, table, "primary_key", ",".join(keys), _row_key(table)))
    emails = tables["managers"].groupBy("email").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts.append(_violation(emails, "managers", "unique", "email", F.col("email")))
    for table, df in tables.items():
        failed = df.select(_row_key(table).alias("row_key"),
                           F.explode(F.array_compact(F.array(*_row_rules(df, table)))).alias("_v"))
        parts.append(failed.select(F.lit(table).alias("table_name"), "_v.rule", "_v.column_name", "row_key"))
    fks = (("stores", "manager_id", "managers", "manager_id"),
           ("snapshots", "store_id", "stores", "store_id"),
           ("snapshot_channels", "snapshot_id", "snapshots", "snapshot_id"))
    for child, col, parent, pcol in fks:
        df = tables[child]
        ref = tables[parent].select(F.col(pcol).alias(col)).distinct()
        orphans = df.where(F.col(col).isNotNull()).join(ref, col, "left_anti")
        parts.append(_violation(orphans, child, "foreign_key", col, _row_key(child)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_bytes(df: DataFrame, key: str) -> Column:
    """32 bytes derived from a key of any length, held as data so that no plan or log shows them."""
    derived = bytearray(hashlib.sha256(key.encode()).digest())
    return df.sparkSession.createDataFrame([(derived,)], "key binary").select("key").scalar()


def protect_column(df: DataFrame, col: str, key: str, out: str) -> DataFrame:
    """Encrypt a sensitive column (AES-GCM, base64 text); NULL or empty values become NULL."""
    value = F.when(F.coalesce(F.col(col), F.lit("")) != F.lit(""), F.col(col))
    encrypted = F.aes_encrypt(value.cast("binary"), _key_bytes(df, key), F.lit("GCM"), F.lit("DEFAULT"))
    cipher = F.regexp_replace(F.base64(encrypted), r"[\r\n]", "")
    return df.withColumn(out, F.when(value.isNotNull(), cipher))


def reveal_column(df: DataFrame, col: str, key: str, out: str) -> DataFrame:
    """Decrypt a protected column; NULL stays NULL, a wrong key or corrupt text reads as ''."""
    plain = F.try_aes_decrypt(F.try_to_binary(F.col(col), F.lit("base64")), _key_bytes(df, key),
                              F.lit("GCM"), F.lit("DEFAULT"))
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.coalesce(plain.cast("string"), F.lit(""))))
