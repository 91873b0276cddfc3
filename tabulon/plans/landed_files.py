"""Looking over landed files before they are used: what their fields hold, and
which files were likely sent twice."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.parsing import decimal_number, field, split_fields
from tabulon.operators.staging import fit_input
from tabulon.plans import hr
from tabulon.plans.landing import DATA_SETS
from tabulon.session import shared_folder
from tabulon.sources.landed import LINE_KEY, clean_lines, dealt_out, read_table, without_copies

# Header lines of the delimited files, which also name their fields.
HEADERS = {
    "fuel": "MPG,CYLINDERS,DISPLACEMENT,HORSEPOWER,WEIGHT,ACCELERATION,MODELYEAR,NAME",
    "car": "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE",
    "flower": "SepalLength,SepalWidth,PetalLength,PetalWidth,Species",
}
FIELDS = {**{name: tuple(header.split(",")) for name, header in HEADERS.items()}, "staff": hr.STAFF_FIELDS}

FILE = ["data_set", "file_name"]
# Two numbers of 60 bits that tell a record's text, and those that a file's marks are nearest to.
TEXT = ["text", "text_more"]
MARKS_NEAR = [at << 58 for at in range(4)]


def _lines(spark: SparkSession, tables_dir: str, data_set: str) -> DataFrame:
    return read_table(spark, f"{tables_dir.rstrip('/')}/{DATA_SETS[data_set].table}.parquet").select(*LINE_KEY, "line")


def _field_values(spark: SparkSession, tables_dir: str, data_set: str) -> DataFrame:
    """One row per record and field: ``data_set``, ``field`` and ``value``, NULL if the record has none."""
    names = FIELDS[data_set]
    if data_set == "staff":
        values = [F.col(name) for name in names]
        records = hr.staff_records(spark, tables_dir)
    else:
        header = F.upper("line") == HEADERS[data_set].upper()
        records = clean_lines(_lines(spark, tables_dir, data_set)).where(F.col("line").rlike(r"\S") & ~header).distinct()
        records = records.select(split_fields("line").alias("parts"))
        values = [field(F.col("parts"), at) for at in range(len(names))]
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in zip(names, values, strict=True)])
    return records.select(F.lit(data_set).alias("data_set"), F.inline(pairs))


def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every field of the landed files holds, before any cleaning.

    Per ``data_set`` and ``field``: its ``records``, how many are ``filled``
    (neither missing nor blank), how many ``different`` values these have, as
    written, how many are ``numbers``, with their ``low`` and ``high``, and the
    commonest value, ``top``, with its ``top_count``; of equally common ones the
    first in code point order. A data set without records keeps its rows.

    Values are counted first, and fields are summed up from the counts. So a
    value in most records costs no more than a rare one, and distinct values and
    the commonest are exact without a sort.
    """
    values = reduce(DataFrame.unionByName, [_field_values(spark, tables_dir, name) for name in DATA_SETS])
    counted = values.groupBy("data_set", "field", "value").agg(F.count("*").alias("n"))
    filled = F.coalesce(F.col("value").rlike(r"\S"), F.lit(False))
    number = decimal_number("value")
    commonest = F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), F.col("value"))))
    found = counted.groupBy("data_set", "field").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.count_if(filled).alias("different"),
        F.sum(F.when(number.isNotNull(), F.col("n"))).alias("numbers"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
        commonest.alias("top"),
    )
    every = spark.createDataFrame([(name, one) for name, names in FIELDS.items() for one in names], "data_set string, field string")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("records", "filled", "different", "numbers")]
    return every.join(found, ["data_set", "field"], "left").select(
        "data_set", "field", *counts, "low", "high", F.col("top.value").alias("top"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count")
    )


def record_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``data_set``, ``file_name`` and ``line`` of every record in the landed files."""

    def texts(name: str) -> DataFrame:
        read = DATA_SETS[name].read(clean_lines(_lines(spark, tables_dir, name)))
        records = without_copies(read.where("is_record and not header").select(*LINE_KEY, "line"))
        return records.select(F.lit(name).alias("data_set"), "file_name", "line")

    return reduce(DataFrame.unionByName, [texts(name) for name in DATA_SETS])


def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed now and written to the shared folder, where there is one."""
    return df.checkpoint() if shared_folder(df.sparkSession) else df


def _holding_all(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` whose ``original`` holds each text of ``file_name`` as often or more.

    An original is compared like a file of its own, so one reading of ``texts``
    counts what files want and what originals hold.
    """
    pair, place = [*FILE, "original", "original_records"], ["data_set", "original", *TEXT]
    originals = pairs.select("data_set", F.col("original").alias("file_name"), "original", "original_records").distinct()
    counts = dealt_out(texts.join(pairs.select(*pair).unionByName(originals), FILE), *place).groupBy(*pair, *TEXT).agg(F.count("*").alias("n"))
    held = F.max(F.when(F.col("file_name") == F.col("original"), F.col("n"))).over(Window.partitionBy(*place))
    enough = F.coalesce(held >= F.col("n"), F.lit(False))
    wanted = counts.withColumn("enough", enough).where("file_name != original")
    return wanted.groupBy(*pair).agg(F.min("enough").alias("whole")).where("whole").drop("whole")


def repeated_files(records: DataFrame) -> DataFrame:
    """Files whose records all stand in another file of the same data set.

    ``records`` has ``data_set``, ``file_name`` and ``line``. A file repeats
    another that holds each of its record texts at least as often, and more
    records. Of files with equal records, those after the first name repeat it.
    The result has ``data_set``, ``file_name``, ``original`` (the repeated file;
    of several the one with most records, then the first name) and ``records``.
    No original is itself listed.

    A text is told by 120 bits of its SHA-256, and files with equal records by
    the sums of these; only the first of them is looked at further. A few texts
    of each file are its marks. Whatever repeats a file holds all its marks, so
    only larger files that do are compared with it text by text: first the
    largest, and if that lacks something, the others. So the records of most
    files are never dealt out again, and the small tables in between are written,
    as Spark then knows that they are small enough to send to every task.
    """
    with ExitStack() as stack:

        def staged(df: DataFrame, name: str) -> DataFrame:
            return stack.enter_context(fit_input(df, f"resends-{name}", cached=False))

        digest = F.sha2("line", 256)
        numbers = [F.conv(F.substring(digest, at, 15), 16, 10).cast("long").alias(name) for name, at in zip(TEXT, (1, 16), strict=True)]
        texts = staged(records.select(*FILE, *numbers), "texts")
        sums = [F.sum(F.col(name).cast("decimal(19,0)")).alias(f"sum_{name}") for name in TEXT]
        marks = F.array_distinct(F.array(*[F.min(F.col(TEXT[0]).bitwiseXOR(near)).bitwiseXOR(near) for near in map(F.lit, MARKS_NEAR)]))
        files = staged(texts.groupBy(*FILE).agg(F.count("*").alias("records"), *sums, marks.alias("marks")), "files")
        alike = [c for c in files.columns if c != "file_name"]
        firsts = staged(files.groupBy(*alike).agg(F.min("file_name").alias("file_name")), "firsts")

        mark = ["data_set", TEXT[0]]
        marked = firsts.select(*FILE, "records", F.explode("marks").alias(TEXT[0]))
        found = texts.join(marked.select(*mark), mark, "left_semi").select(*FILE, TEXT[0]).distinct()
        sizes = firsts.select("data_set", F.col("file_name").alias("original"), F.col("records").alias("original_records"))
        holders = staged(found.withColumnRenamed("file_name", "original").join(sizes, ["data_set", "original"]), "holders")

        rarest = F.min(F.struct("holders", TEXT[0])).alias("rarest")
        rare = marked.join(holders.groupBy(*mark).agg(F.count("*").alias("holders")), mark).groupBy(*FILE, "records").agg(rarest)
        larger = rare.select(*FILE, "records", f"rarest.{TEXT[0]}").join(holders, mark).where("original_records > records")
        pairs = larger.select(*FILE, "original", "original_records").join(firsts.select(*FILE, "marks"), FILE)
        met = pairs.withColumn(TEXT[0], F.explode("marks")).join(holders.drop("original_records"), ["data_set", "original", TEXT[0]])
        met = met.groupBy(*pairs.columns).agg(F.count("*").alias("met")).where("met = size(marks)")
        possible = staged(met.drop("marks", "met"), "possible")

        best = F.min(F.struct((-F.col("original_records")).alias("less"), F.col("original"))).alias("best")
        best_of = [*FILE, "best.original", (-F.col("best.less")).alias("original_records")]
        likely = staged(possible.groupBy(*FILE).agg(best).select(*best_of), "likely")
        sure = staged(_holding_all(likely, texts), "sure")
        others = possible.join(sure, FILE, "left_anti").join(likely, [*FILE, "original"], "left_anti")
        more = _holding_all(staged(others, "others"), texts)
        within = sure.unionByName(more).groupBy(*FILE).agg(best).select("data_set", F.col("file_name").alias("first"), F.col("best.original").alias("within"))

        classes = firsts.withColumnRenamed("file_name", "first")
        listed = files.join(classes, alike).join(within, ["data_set", "first"], "left").withColumn("original", F.coalesce("within", "first"))
        return _kept(listed.where("original != file_name").select(*FILE, "original", "records"))


def landing_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose records all stand in another file too: likely resends,
    which every report counts twice. See ``repeated_files``."""
    return repeated_files(record_texts(spark, tables_dir))
