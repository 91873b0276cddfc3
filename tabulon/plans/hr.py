"""HR reports over employee JSON lines and the department dictionary.

Employee records land as JSON-lines files (``staff_lines``); departments are
a small dictionary of JSON strings (``dept_json``). Ages and salaries are
kept as text, as landed, and read as numbers only where a report compares
or averages them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.parsing import decimal_number
from tabulon.operators.relational import (
    filter_equals,
    filter_greater_than,
    group_avg_max,
    group_count,
    inner_equi_join,
    limit_rows,
    select_columns,
)
from tabulon.operators.stats import grouped_medians
from tabulon.sources.json_records import Parsed, found_fields, parse_json_objects, read_found_fields
from tabulon.sources.landed import clean_lines, read_table
from tabulon.sources.schema import apply_schema

STAFF_FIELDS = ("deptid", "idade", "nome", "salario", "sexo")
# The fields the per-department reports read.
REPORT_FIELDS = ("deptid", "idade", "salario")
DEPT_FIELDS = ("id", "nome")

PRODUCT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("nome", T.StringType(), False)]
)


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def parse_staff_lines(lines: DataFrame) -> Parsed:
    """Employee rows from landed JSON lines, and the lines that are not a
    JSON object (blank, truncated, arrays, other text). Row by row, so it
    runs on streams too."""
    cleaned = clean_lines(lines.select("file_name", "line_no", "line"))
    return parse_json_objects(cleaned, "line", STAFF_FIELDS, keep=("file_name", "line_no"))


def parse_staff(lines: DataFrame) -> Parsed:
    """``parse_staff_lines`` with copies of a line (a file registered twice)
    counted once; a record re-sent on another line stays a separate row."""
    parsed = parse_staff_lines(lines)
    return Parsed(parsed.records.distinct(), parsed.rejects.distinct())


def parse_departments(dept_json: DataFrame) -> DataFrame:
    """``(rec_no, id, nome)`` for every record that is a JSON object."""
    return parse_json_objects(dept_json, "json", DEPT_FIELDS, keep=("rec_no",)).records


def staff_rows(spark: SparkSession, tables_dir: str, fields: Sequence[str] = STAFF_FIELDS) -> DataFrame:
    """Employee rows with their line key and only ``fields``, one per line.

    Copies of a line are identical, so removing them after projecting to the
    key and the fields a report needs gives the same rows as removing them
    from whole records, and the de-duplication shuffle carries less.
    """
    records = parse_staff_lines(read_table(spark, _table(tables_dir, "staff_lines"))).records
    return records.select("file_name", "line_no", *fields).distinct()


def staff_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed employee rows, one per distinct landed line."""
    return staff_rows(spark, tables_dir)


def staff_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 employee rows by file name and line number."""
    return limit_rows(staff_records(spark, tables_dir), 20, ["file_name", "line_no"])


def staff_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee lines that are not one JSON object, for the quarantine."""
    return parse_staff(read_table(spark, _table(tables_dir, "staff_lines"))).rejects


def dept_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department dictionary as ``(rec_no, id, nome)``."""
    return parse_departments(read_table(spark, _table(tables_dir, "dept_json")))


def products_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product list bound to ``(id bigint not null, nome string not null)``;
    a NULL fails the job naming the column."""
    products = read_table(spark, _table(tables_dir, "products")).select("product_id", "name")
    return apply_schema(products, PRODUCT_SCHEMA)


def staff_name_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and salary of every employee row."""
    return select_columns(staff_rows(spark, tables_dir, ["nome", "salario"]), ["file_name", "line_no", "nome", "salario"])


def staff_age_60(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose age text reads as the number 60 (60, 060, 60.0)."""
    return filter_equals(staff_records(spark, tables_dir), "idade", 60)


def staff_count_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact ``sexo`` value; NULL is a group of its own."""
    return group_count(staff_rows(spark, tables_dir, ["sexo"]), ["sexo"])


def staff_dept_salary_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department id: mean numeric salary and the largest age as text."""
    return group_avg_max(staff_rows(spark, tables_dir, REPORT_FIELDS), ["deptid"], "salario", "idade")


def staff_dept_max_age_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department id: mean numeric salary and the numerically largest age."""
    return group_avg_max(
        staff_rows(spark, tables_dir, REPORT_FIELDS), ["deptid"], "salario", "idade", numeric_max=True
    )


def staff_dept_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with their department records, matched on exact id text.

    An id on several records gives one row per match.
    """
    staff = staff_records(spark, tables_dir)
    depts = dept_records(spark, tables_dir)
    return inner_equi_join(staff, depts, "deptid", "id", "right_")


def department_report_from(staff: DataFrame, depts: DataFrame, older_than: float = 30) -> DataFrame:
    """Mean salary and largest age text per department, for employees older
    than ``older_than`` who belong to a known department.

    The join only decides which departments count: repeating a department
    record repeats all its employees, which changes neither a mean nor a
    maximum. So the report is an aggregation with map-side partial
    aggregation (a department holding most employees costs no more than any
    other) and a semi join of one row per department with the dictionary's ids.
    """
    older = filter_greater_than(staff, "idade", older_than)
    per_dept = group_avg_max(older, ["deptid"], "salario", "idade")
    known = depts.select(F.col("id").alias("deptid")).filter(F.col("deptid").isNotNull())
    return per_dept.join(known, "deptid", "left_semi")


def department_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the department report does with every employee record, and why.

    Per department id and ``outcome``: the number of ``employees`` and how many
    of them are ``with_salary``. A record has the first outcome that fits:
    ``no_age``, ``not_over_30``, ``no_department``, ``unknown_department``,
    ``repeated`` (several department records have the id) or ``counted``.

    Employees are counted before departments are looked up, so a department that
    holds most of them costs no more than any other.
    """
    age = decimal_number("idade")
    by_age = F.when(age.isNull(), "no_age").when(age <= 30, "not_over_30").when(F.col("deptid").isNull(), "no_department")
    staff = staff_rows(spark, tables_dir, REPORT_FIELDS).select("deptid", by_age.alias("outcome"), decimal_number("salario").alias("salary"))
    counts = staff.groupBy("deptid", "outcome").agg(F.count("*").alias("employees"), F.count("salary").alias("with_salary"))
    known = dept_records(spark, tables_dir).groupBy(F.col("id").alias("deptid")).agg(F.count("*").alias("_records"))
    by_department = F.when(F.col("_records").isNull(), "unknown_department").when(F.col("_records") > 1, "repeated").otherwise("counted")
    joined = counts.join(known, "deptid", "left").withColumn("outcome", F.coalesce("outcome", by_department))
    return joined.select("deptid", "outcome", "employees", "with_salary")


def department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship HR report (see ``department_report_from``)."""
    return department_report_from(
        staff_rows(spark, tables_dir, REPORT_FIELDS), dept_records(spark, tables_dir)
    )


def pay_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department id, the numbers and median salaries of women and men, and
    ``gap``, the share by which the women's median is lower.

    Only employees with a numeric salary and a known sex count, however its
    letters are written.
    """
    sex = F.lower(F.trim("sexo"))
    staff = staff_rows(spark, tables_dir, ["deptid", "salario", "sexo"]).where(sex.isin("female", "male"))
    medians = grouped_medians(staff.select("deptid", sex.alias("sex"), decimal_number("salario").alias("salary")), ["deptid", "sex"], "salary")

    def of(who: str, column: str) -> Column:
        return F.max(F.when(F.col("sex") == who, F.col(column)))

    return (
        medians.groupBy("deptid")
        .agg(
            F.coalesce(of("female", "n"), F.lit(0)).alias("women"),
            F.coalesce(of("male", "n"), F.lit(0)).alias("men"),
            of("female", "median").alias("median_women"),
            of("male", "median").alias("median_men"),
        )
        .withColumn("gap", 1 - F.try_divide("median_women", "median_men"))
    )


def staff_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns and types of the employee records as the data has them, with
    ``n``, the number of records in which a column is filled.

    One pass finds names and types, and a second reads the records with them.
    """
    lines = clean_lines(read_table(spark, _table(tables_dir, "staff_lines")).select("file_name", "line_no", "line"))
    fields = sorted((r["field"], r["type"]) for r in found_fields(lines, "line").collect())
    if not fields:
        return spark.createDataFrame([], "field string, type string, n bigint")
    names = [f"_{i}" for i in range(len(fields))]
    records = read_found_fields(lines, "line", fields, ["file_name", "line_no"]).toDF("file_name", "line_no", *names)
    filled = records.select("file_name", "line_no", *[F.col(c).isNotNull().alias(c) for c in names]).distinct()
    counts = filled.agg(*[F.count_if(c).alias(c) for c in names]).first()
    return spark.createDataFrame([(*field, counts[c]) for field, c in zip(fields, names, strict=True)], "field string, type string, n bigint")
