"""Readers for the landing tables, always with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardloom import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def instructions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instructions")


def fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetches")


def raw_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_objects")


def reward_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reward_rates")


def wallet_queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wallet_queries")


def window_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_files")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events")
