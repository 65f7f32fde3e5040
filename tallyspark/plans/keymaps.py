"""Name-to-id maps over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.functions.text import full_name
from tallyspark.operators.keymap import key_map


def region_key_map(region_dim: DataFrame) -> DataFrame:
    return key_map(region_dim, "region", "region_id")


def country_key_map(country_dim: DataFrame) -> DataFrame:
    return key_map(country_dim, "country", "country_id")


def customer_key_map(customer_dim: DataFrame) -> DataFrame:
    """Full name to id; namesakes map to the highest id."""
    return key_map(customer_dim, full_name("first_name", "last_name"), "customer_id", "name")


def category_key_map(category_dim: DataFrame) -> DataFrame:
    return key_map(category_dim, "category", "category_id")


def product_key_map(product_dim: DataFrame) -> DataFrame:
    """Product name to id; a name with several prices or categories maps to its highest id."""
    return key_map(product_dim, "product_name", "product_id")
