"""Product keys, sites and cities derived from URLs and city texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host label (before '.example' or the site's public suffix) to site name.
SITE_BY_HOST_LABEL = {
    "gyg": "GYG", "viator": "Viator", "tripadvisor": "Tripadvisor",
    "musement": "Musement", "headout": "Headout", "civitatis": "Civitatis",
}

# City spellings that name the same place (lower-cased alias -> name).
CITY_ALIASES = {"mt-vesuvius": "mount-vesuvius"}


def product_uid(url: Column, site: Column) -> Column:
    """Site-specific product id from an already cleaned URL.

    GYG, Headout and Musement: the text after the last ``-`` without slashes.
    Viator and Civitatis: the text after the last ``/``.  Tripadvisor: the
    third ``-``-separated part of the whole URL.
    """
    u = F.lower(url)
    after_dash = F.regexp_replace(F.substring_index(u, "-", -1), "/", "")
    after_slash = F.substring_index(u, "/", -1)
    third_part = F.split_part(u, F.lit("-"), F.lit(3))
    return (F.when(url.isNull(), F.lit(None).cast("string"))
            .when(site.isin("GYG", "Headout", "Musement"), after_dash)
            .when(site.isin("Viator", "Civitatis"), after_slash)
            .when(site == "Tripadvisor", third_part))


def url_host(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)


def url_path_segments(url: Column) -> Column:
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+([^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda seg: seg != "")


def site_from_url(url: Column) -> Column:
    label = F.lower(F.regexp_extract(url_host(url), r"([^.]+)[.]example$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in SITE_BY_HOST_LABEL.items() for x in kv])
    return F.try_element_at(mapping, label)


def title_case(text: Column) -> Column:
    """Capitalise the first letter of each part split on ``-`` or space, lower-case the rest."""
    parts = F.split(text, r"(?<=[- ])")
    cased = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                                  F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def normalize_city(city: Column) -> Column:
    """Apply city aliases (any case), then title case."""
    lowered = F.lower(city)
    aliased = city
    for alias, name in CITY_ALIASES.items():
        aliased = F.when(lowered == alias, F.lit(name)).otherwise(aliased)
    return title_case(aliased)


def city_from_text(city: Column) -> Column:
    """City as written in a listing row: spaces read as hyphens, then aliases and title case."""
    return normalize_city(F.regexp_replace(city, " ", "-"))


def city_from_url(url: Column, site: Column) -> Column:
    """City from a product URL path, by site; NULL for sites whose URLs carry none."""
    seg = url_path_segments(url)
    first = F.regexp_replace(F.try_element_at(seg, F.lit(1)), r"-l[0-9]+$", "")
    after_tours = F.try_element_at(seg, F.array_position(seg, "tours").cast("int") + 1)
    second = F.try_element_at(seg, F.lit(2))
    raw = (F.when(site == "GYG", first)
           .when(site == "Viator", F.when(F.array_position(seg, "tours") > 0, after_tours))
           .when(site.isin("Musement", "Civitatis"), second))
    return normalize_city(raw)
