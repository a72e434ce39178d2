"""Decimal types shared by tables and reports."""

from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
UNROUNDED_COMMISSION = DecimalType(17, 6)
REPORTED_COMMISSION = DecimalType(16, 5)
ONE_DECIMAL_PLACE = DecimalType(3, 1)
