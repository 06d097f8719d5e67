"""Loading raw files, exporting CSV and JSON snapshots, and ad-hoc SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_risk.functions.text import BANNED_CONSTRUCTS, PII_FIELDS, WRITE_KEYWORDS
from wager_risk.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS


class MissingInput(RuntimeError):
    """A raw input file or one of its required columns is missing."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def load_raw(
    spark: SparkSession, base_dir: str, names: Sequence[str] = ("player_accounts", "bet_transactions", "assessments"), fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read each raw table with its declared schema.

    Fails when a file is missing or lacks a required column; extra columns
    are ignored.  Only file footers (or the CSV header) are read here.
    """
    out = {}
    for name in names:
        path = f"{base_dir.rstrip('/')}/{name}.{fmt}"
        if not _path_exists(spark, path):
            raise MissingInput(f"missing input file: {path}")
        if fmt == "csv":
            header = spark.read.option("header", True).csv(path).schema
        else:
            header = spark.read.parquet(path).schema
        present = {f.name.lower() for f in header.fields}
        missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c.lower() not in present]
        if missing:
            raise MissingInput(f"{name} lacks required columns: {', '.join(missing)}")
        schema = RAW_SCHEMAS[name]
        if fmt == "csv":
            # Columns by name: files may have more of them, in any order.
            raw = spark.read.option("header", True).csv(path)
            by_name = {c.lower(): c for c in raw.columns}
            out[name] = raw.select(
                *(
                    (F.col(f"`{by_name[f.name.lower()]}`") if f.name.lower() in by_name else F.lit(None))
                    .try_cast(f.dataType)
                    .alias(f.name)
                    for f in schema.fields
                )
            )
        else:
            out[name] = spark.read.schema(schema).parquet(path)
    return out


# CSV options that keep raw values unchanged: no whitespace trimming and
# timestamps with all six fractional digits.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    """Write ``columns`` of ``df`` to a CSV folder with a header (NULL as an
    empty field, values unchanged) and return the rows read back."""
    df.select(*columns).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.select(*columns).schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_json(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a JSON-lines snapshot (optionally one folder per key value)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)
    return df.sparkSession.read.json(path)


# -- ad-hoc SQL ------------------------------------------------------------------

def sql_policy_violations(sql: str) -> list[str]:
    """Statement-shape, write-keyword and banned-construct problems of one SQL
    text (checked before Spark sees it, because ``spark.sql`` runs commands
    eagerly)."""
    s = re.sub(r";\s*$", "", (sql or "").strip())
    out = []
    if not s:
        return ["empty"]
    head = s.lstrip().upper()
    if not (head.startswith("SELECT") or head.startswith("WITH")):
        out.append("not_select")
    if re.search(r"\b(" + "|".join(WRITE_KEYWORDS) + r")\b", s, re.IGNORECASE):
        out.append("write_keyword")
    for field in PII_FIELDS:
        if re.search(rf"\b{field}\b", s.lower()):
            out.append(f"pii:{field}")
    for pat in BANNED_CONSTRUCTS:
        if re.search(pat, s, re.IGNORECASE):
            out.append(f"banned:{pat}")
    return out


#: Functions that analysts may call: none of them reads files, settings or the session, or runs code.
ANALYST_FUNCTIONS = frozenset(
    """
    abs add_months any any_value approx_count_distinct approx_percentile array array_agg array_contains array_distinct
    array_join array_max array_min array_size array_sort avg between bool_and bool_or bround cardinality ceil ceiling char_length
    coalesce collect_list collect_set concat concat_ws contains corr count count_if covar_pop covar_samp cume_dist
    current_date date date_add date_diff date_format date_part date_sub date_trunc datediff day dayofmonth dayofweek
    dayofyear dense_rank element_at endswith every exp explode extract first first_value floor greatest hour if ifnull
    initcap instr isnotnull isnull kurtosis lag last last_day last_value lcase lead least left length ln locate log log10
    log2 lower lpad ltrim map max max_by mean median min min_by minute mod mode month months_between named_struct nth_value
    ntile nullif nvl nvl2 percent_rank percentile percentile_approx pmod position pow power quarter rank regexp_count
    regexp_extract regexp_like regexp_replace regr_slope replace reverse right round row_number rpad rtrim second sequence
    sign size skewness slice some sort_array split sqrt startswith std stddev stddev_pop stddev_samp string struct substr
    substring sum timestamp to_date to_timestamp trim trunc try_add try_avg try_divide try_sum ucase upper var_pop var_samp
    variance weekday weekofyear width_bucket window year
    """.split()
)
_CATALYST = "org.apache.spark.sql.catalyst"
#: Leaves of an analysed plan that hold no stored data: literal rows, and references to WITH clauses.
_DATALESS = {"OneRowRelation", "LocalRelation", "CTERelationRef"}


def _plan_nodes(spark: SparkSession, root, enter=lambda node, name: True) -> Iterator[tuple[object, str]]:
    """Plans and expressions of a query with their class names, those of subqueries and WITH clauses too."""
    gateway = spark.sparkContext._gateway
    waiting = [root]
    while waiting:
        node = waiting.pop()
        name = node.getClass().getSimpleName()
        yield node, name
        if not enter(node, name):
            continue
        below = [node.children()]
        if is_instance_of(gateway, node, f"{_CATALYST}.plans.logical.LogicalPlan"):
            below += [node.expressions(), node.innerChildren()]
        elif is_instance_of(gateway, node, f"{_CATALYST}.expressions.PlanExpression"):
            waiting.append(node.plan())
        waiting += [nodes.apply(i) for nodes in below for i in range(nodes.size())]


def _refused_names(spark: SparkSession, sql: str) -> list[str]:
    """What the parsed query names and analysts may not: functions, and tables by a path or in a database."""
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    out = set()
    for node, name in _plan_nodes(spark, plan):
        if name in ("UnresolvedFunction", "UnresolvedTableValuedFunction"):
            called = (node.nameParts() if name == "UnresolvedFunction" else node.name()).mkString(".").lower()
            if called not in ANALYST_FUNCTIONS:
                out.add(f"calls {called}")
        elif name == "UnresolvedRelation" and node.multipartIdentifier().size() > 1:
            out.add(f"reads {node.multipartIdentifier().mkString('.')}")
    return sorted(out)


def _foreign_relations(spark: SparkSession, query: DataFrame, allowed: Iterable[str]) -> list[str]:
    """What the analysed query reads besides the temporary views ``allowed``."""
    known = {name.lower() for name in allowed}

    def is_known(node) -> bool:
        return node.isTempView() and node.desc().identifier().table().lower() in known

    out = set()
    for node, name in _plan_nodes(spark, query._jdf.queryExecution().analyzed(), lambda node, name: name != "View"):
        if name == "View":
            if not is_known(node):
                out.add(node.desc().identifier().unquotedString())
        elif name not in _DATALESS and is_instance_of(spark.sparkContext._gateway, node, f"{_CATALYST}.plans.logical.LeafNode"):
            out.add(name)
    return sorted(out)


def analyst_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str, limit: int = 200) -> DataFrame:
    """Run read-only Spark SQL over the given views (personal columns
    removed) and cap the result at ``limit`` rows.

    The views carry no names or e-mail addresses, and the query may read
    nothing else: neither files nor other tables of the session.  What it reads
    is taken from Spark's own analysis, after all names are resolved, and it may
    call only ``ANALYST_FUNCTIONS``.  Nothing runs before both are checked.
    """
    problems = sql_policy_violations(sql)
    text = re.sub(r";\s*$", "", (sql or "").strip())
    problems = problems or _refused_names(spark, text)
    if problems:
        raise ValueError(f"query rejected: {', '.join(problems)}")
    for name, df in tables.items():
        keep = [c for c in df.columns if c.lower() not in PII_FIELDS]
        df.select(*keep).createOrReplaceTempView(name)
    query = spark.sql(text)
    foreign = _foreign_relations(spark, query, tables)
    if foreign:
        raise ValueError(f"query rejected: reads {', '.join(foreign)}")
    return query.limit(limit)


def with_source(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("snapshot", F.lit(name))
