"""Investigation reports for the legal and claims teams: identity resolution, claim networks and duplicate addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.money import total
from hearthbook.functions.text import (
    extract_identifier_digits,
    normalize_and_collapse_spaces,
)
from hearthbook.operators.graphs import connected_components, build_shared_token_edges
from hearthbook.operators.joins import lookup
from hearthbook.operators.similarity import (
    build_near_duplicate_edges,
    find_near_duplicates,
)
from hearthbook.plans.measures import with_claim_count, with_total_paid
from hearthbook.rules import has_too_many_claims
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import materialise

_ADDRESS_BLOCKING_KEYS = ("zipcode", "house_number", "unit")


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer ids that belong to the same person.

    Two ids match if they share an SSN, or both a phone number and a birth date. Matches are
    transitive. ``person_id`` is the lowest customer id in the group.
    """
    customers = SourceCatalog(spark, source)["customer_info"]
    phone_birth_key = F.concat(
        extract_identifier_digits("phone"),
        F.lit("/"),
        F.col("birth_date").cast("string"),
    )
    match_keys = customers.select(
        "customer_id",
        F.explode(F.array(extract_identifier_digits("ssn"), phone_birth_key)).alias(
            "mark"
        ),
    )
    components = connected_components(
        build_shared_token_edges(match_keys, "customer_id", "mark")
    )
    return customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def claim_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Find networks of two or more customers connected by claims on the same houses.

    ``network_id`` is the lowest customer id in the network.
    """
    catalog = SourceCatalog(spark, source)
    components = connected_components(
        build_shared_token_edges(catalog["claim_history"], "customer_id", "house_id")
    )
    members = components.toDF("customer_id", "network_id", "customer_count")
    claims = lookup(
        catalog.claims("customer_id", "house_id").dropna(),
        members,
        "customer_id",
        "inner",
    )
    return (
        with_total_paid(claims, catalog)
        .groupBy("network_id", "customer_count")
        .agg(
            F.count_distinct("house_id").alias("house_count"),
            F.count("*").alias("claim_count"),
            total("total_paid").alias("total_paid"),
        )
    )


def _normalise_addresses(catalog: SourceCatalog) -> DataFrame:
    """Return each address's normalised first line as ``street``, plus the exact-match ``_ADDRESS_BLOCKING_KEYS``."""
    street = normalize_and_collapse_spaces("address_line1")
    return catalog["address"].select(
        "address_id",
        F.rtrim("zipcode").alias("zipcode"),
        F.regexp_substr(street, F.lit("^[0-9]+")).alias("house_number"),
        F.coalesce(normalize_and_collapse_spaces("address_line2"), F.lit("")).alias(
            "unit"
        ),
        street.alias("street"),
    )


def similar_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Find near-duplicate addresses that could hide a house's claim history.

    Zip code, house number and second line must match exactly, and the first lines must be within
    an edit distance of two. Case and extra spaces in the address lines are ignored.
    """
    pairs = find_near_duplicates(
        _normalise_addresses(SourceCatalog(spark, source)),
        "address_id",
        _ADDRESS_BLOCKING_KEYS,
        "street",
    )
    return pairs.toDF("address_id", "other_address_id", "edit_distance")


def pooled_claim_history(spark: SparkSession, source: Source) -> DataFrame:
    """Find houses that are within the claim count limit only because their site's claims are split across ids.

    A site is an address and all of its direct or transitive near-duplicates; ``site_id`` is its
    lowest address id. ``site_claims`` is the total claim count across the site's houses.
    """
    catalog = SourceCatalog(spark, source)
    edges = build_near_duplicate_edges(
        _normalise_addresses(catalog), "address_id", _ADDRESS_BLOCKING_KEYS, "street"
    )
    components = connected_components(edges).withColumnRenamed("node", "address_id")
    houses = materialise(
        lookup(
            with_claim_count(catalog["house_info"], catalog), components, "address_id"
        )
        .select(
            "house_id",
            F.coalesce("component", "address_id").alias("site_id"),
            "claim_count",
        )
        .dropna()
    )
    sites = houses.groupBy("site_id").agg(
        F.count("*").alias("site_houses"), F.sum("claim_count").alias("site_claims")
    )
    over_limit_sites = sites.filter(has_too_many_claims("site_claims"))
    return lookup(
        houses.filter(~has_too_many_claims()), over_limit_sites, "site_id", "inner"
    ).select("house_id", "claim_count", "site_id", "site_houses", "site_claims")
