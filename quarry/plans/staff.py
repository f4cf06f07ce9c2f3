"""Payroll window reports over the ``staff`` table.

Order everywhere is salary descending with NULL salaries first; reports that need a
strict order break ties by ``employee_id``. All ranking windows use
:func:`quarry.operators.windows.order_positions`, which works from the number of rows that each
salary has and never gathers the table or a department into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import windows as W
from quarry.operators.columns import days_since, format_line, normalize_case
from quarry.sources.tables import read_table

PERSON = ["employee_id", "first_name", "last_name", "salary"]
AS_OF = "2020-01-31"


def staff(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff")


def _positions(spark, root, by_department=False, tiebreak=False) -> DataFrame:
    cols = PERSON + (["department"] if by_department else [])
    return W.order_positions(
        staff(spark, root).select(*cols),
        "salary",
        tiebreak="employee_id" if tiebreak else None,
        partition_by=["department"] if by_department else [],
    )


def salary_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Employees numbered 1..N by salary, highest first, ids breaking ties."""
    return _positions(spark, root, tiebreak=True).select(*PERSON, F.col("_row_num").cast("int").alias("row_num"))


def dept_salary_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Employees numbered 1..n within each department by salary."""
    pos = _positions(spark, root, by_department=True, tiebreak=True)
    return pos.select(*PERSON, "department", F.col("_row_num").cast("int").alias("row_num"))


def salary_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank by salary over the whole table; ties share a rank and leave a gap."""
    return _positions(spark, root).select(*PERSON, F.col("_rank").cast("int").alias("rank"))


def dept_salary_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank by salary within each department."""
    pos = _positions(spark, root, by_department=True)
    return pos.select(*PERSON, F.col("_rank").cast("int").alias("rank"))


def salary_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank by salary, no gaps after ties."""
    return _positions(spark, root).select(*PERSON, F.col("_dense_rank").cast("int").alias("dense_rank"))


def salary_quartile(spark: SparkSession, root: str, tiles: int = 4) -> DataFrame:
    """Four tiles by salary position; the first tiles take the remainder."""
    pos = _positions(spark, root, tiebreak=True)
    return pos.select(*PERSON, W.ntile_of(F.col("_row_num"), F.col("_n_rows"), tiles).alias("quartile"))


def staff_department_salary_quartile(spark: SparkSession, root: str) -> DataFrame:
    """Four tiles by salary position within each department."""
    pos = _positions(spark, root, by_department=True, tiebreak=True)
    return pos.select(*PERSON, "department", W.ntile_of(F.col("_row_num"), F.col("_n_rows"), 4).alias("quartile"))


def salary_lag_two(spark: SparkSession, root: str) -> DataFrame:
    """Salary of the row two places earlier in salary order; 0.00 where none exists."""
    pos = _positions(spark, root, tiebreak=True).select(*PERSON, "_row_num")
    return W.shifted_value(pos, "salary", "_row_num", -2, 0, "prev_salary").select(*PERSON, "prev_salary")


def salary_lead_one(spark: SparkSession, root: str) -> DataFrame:
    """Salary of the next row in salary order; 0.00 on the last row."""
    pos = _positions(spark, root, tiebreak=True).select(*PERSON, "_row_num")
    return W.shifted_value(pos, "salary", "_row_num", 1, 0, "next_salary").select(*PERSON, "next_salary")


def salary_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Running salary total in salary order; tied salaries share one total."""
    pos = _positions(spark, root)
    return pos.select(*PERSON, F.col("_through_sum").cast("decimal(20,2)").alias("running_total"))


def salary_cume_dist(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows at or ahead of each row's salary."""
    pos = _positions(spark, root)
    return pos.select(*PERSON, (F.col("_through_rows") / F.col("_n_rows")).cast("double").alias("cumulative_distribution"))


def salary_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    """(rank - 1) / (N - 1), 0.0 for a single row."""
    pos = _positions(spark, root)
    pr = F.when(F.col("_n_rows") <= 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (F.col("_n_rows") - 1))
    return pos.select(*PERSON, pr.cast("double").alias("percent_rank"))


def top_salary_each_row(spark: SparkSession, root: str) -> DataFrame:
    """The first salary in salary order on every row: NULL when any salary is NULL."""
    rows = staff(spark, root).select(*PERSON)
    first = F.when(F.count(F.lit(1)) > F.count("salary"), F.lit(None)).otherwise(F.max("salary"))
    return W.broadcast_aggregate(rows, first.cast("decimal(10,2)").alias("highest_salary"))


def lowest_salary_each_row(spark: SparkSession, root: str) -> DataFrame:
    """The last salary in salary order on every row: the lowest non-NULL salary."""
    rows = staff(spark, root).select(*PERSON)
    return W.broadcast_aggregate(rows, F.min("salary").alias("last_salary"))


def dept_max_salary(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with the highest salary of their department."""
    rows = staff(spark, root).select(*PERSON, "department")
    return W.group_aggregate(rows, ["department"], F.max("salary").alias("max_salary_in_dept"))


def dept_min_salary(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with the lowest salary of their department."""
    rows = staff(spark, root).select(*PERSON, "department")
    return W.group_aggregate(rows, ["department"], F.min("salary").alias("min_salary_in_dept"))


def salary_median_each_row(spark: SparkSession, root: str) -> DataFrame:
    """The exact median salary on every row."""
    rows = staff(spark, root).select(*PERSON)
    median = W.exact_median(rows, "salary").select(F.col("median").alias("median_salary"))
    return rows.crossJoin(F.broadcast(median))


def salary_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and an approximate median salary (rank error far below 1%)."""
    return staff(spark, root).agg(
        F.count("salary").alias("n"),
        F.percentile_approx("salary", 0.5, 10000).cast("decimal(10,2)").alias("approx_median"),
    )


def staff_days_since_hire(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Days from each hire date to a fixed date."""
    return days_since(staff(spark, root).select("employee_id", "hire_date"), "hire_date", as_of, "days_since_hire").drop(
        "hire_date"
    )


def staff_name_case(spark: SparkSession, root: str) -> DataFrame:
    """Lower, upper, title and swapped case forms of each first name."""
    forms = {"lower": "name_lower", "upper": "name_upper", "title": "name_title", "swapcase": "name_swapcase"}
    return staff(spark, root).select(
        "employee_id", *[normalize_case("first_name", mode).alias(name) for mode, name in forms.items()]
    )


def staff_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """One formatted line per employee with the salary to two decimals."""
    salary = F.col("salary").cast("decimal(38,2)").cast("string")
    line = format_line("%s %s earns %s in %s", "first_name", "last_name", salary, "department")
    return staff(spark, root).select("employee_id", line.alias("line"))


_P = "employee_id, first_name, last_name, salary"
SALARY_ROW_NUMBER_SQL = f"SELECT {_P}, CAST(ROW_NUMBER() OVER (ORDER BY salary DESC NULLS FIRST, employee_id) AS INTEGER) AS row_num FROM staff"
DEPT_SALARY_ROW_NUMBER_SQL = (
    f"SELECT {_P}, department, CAST(ROW_NUMBER() OVER (PARTITION BY department "
    "ORDER BY salary DESC NULLS FIRST, employee_id) AS INTEGER) AS row_num FROM staff"
)
SALARY_RANK_SQL = f'SELECT {_P}, CAST(RANK() OVER (ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS "rank" FROM staff'
DEPT_SALARY_RANK_SQL = (
    f'SELECT {_P}, CAST(RANK() OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS "rank" FROM staff'
)
SALARY_DENSE_RANK_SQL = f"SELECT {_P}, CAST(DENSE_RANK() OVER (ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS dense_rank FROM staff"
SALARY_QUARTILE_SQL = f"SELECT {_P}, CAST(NTILE(4) OVER (ORDER BY salary DESC NULLS FIRST, employee_id) AS INTEGER) AS quartile FROM staff"
SALARY_LAG_TWO_SQL = f"SELECT {_P}, LAG(salary, 2, 0) OVER (ORDER BY salary DESC NULLS FIRST, employee_id) AS prev_salary FROM staff"
SALARY_LEAD_ONE_SQL = f"SELECT {_P}, LEAD(salary, 1, 0) OVER (ORDER BY salary DESC NULLS FIRST, employee_id) AS next_salary FROM staff"
SALARY_RUNNING_TOTAL_SQL = (
    f"SELECT {_P}, CAST(SUM(salary) OVER (ORDER BY salary DESC NULLS FIRST) AS DECIMAL(20,2)) AS running_total FROM staff"
)
SALARY_CUME_DIST_SQL = f"SELECT {_P}, CUME_DIST() OVER (ORDER BY salary DESC NULLS FIRST) AS cumulative_distribution FROM staff"
SALARY_PERCENT_RANK_SQL = f"SELECT {_P}, PERCENT_RANK() OVER (ORDER BY salary DESC NULLS FIRST) AS percent_rank FROM staff"
TOP_SALARY_EACH_ROW_SQL = (
    f"SELECT {_P}, FIRST_VALUE(salary) OVER (ORDER BY salary DESC NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS highest_salary FROM staff"
)
LOWEST_SALARY_EACH_ROW_SQL = (
    f"SELECT {_P}, LAST_VALUE(salary) OVER (ORDER BY salary DESC NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_salary FROM staff"
)
DEPT_MAX_SALARY_SQL = f"SELECT {_P}, department, MAX(salary) OVER (PARTITION BY department) AS max_salary_in_dept FROM staff"
DEPT_MIN_SALARY_SQL = f"SELECT {_P}, department, MIN(salary) OVER (PARTITION BY department) AS min_salary_in_dept FROM staff"
SALARY_MEDIAN_EACH_ROW_SQL = f"SELECT {_P}, (SELECT CAST(MEDIAN(salary) AS DOUBLE) FROM staff) AS median_salary FROM staff"
STAFF_DAYS_SINCE_HIRE_SQL = f"SELECT employee_id, CAST(DATE '{AS_OF}' - hire_date AS INTEGER) AS days_since_hire FROM staff"
STAFF_REPORT_LINES_SQL = (
    "SELECT employee_id, first_name || ' ' || last_name || ' earns ' || CAST(salary AS VARCHAR) || ' in ' || department "
    "AS line FROM staff"
)
STAFF_DEPARTMENT_SALARY_QUARTILE_SQL = """
SELECT employee_id, first_name, last_name, salary, department,
       CAST(ntile(4) OVER (PARTITION BY department ORDER BY salary DESC NULLS FIRST, employee_id) AS INTEGER) AS quartile
FROM staff"""
