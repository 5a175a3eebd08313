"""Parse directory listings fetched from the sites that publish the ledgers, and select the archives to download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.ranking import get_first_per_group, get_top_k_per_group
from balancete.distributed.scratch import materialize
from balancete.functions.markup import extract_href_attributes, parse_href_value
from balancete.functions.periods import LANDING_FOLDER

_YEAR_LINK_PATTERN = r"\A[0-9]{4}/\z"


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract the links from the latest successful fetch of each URL, numbered in page order.

    Links are extracted before fetches are deduplicated, to avoid shuffling the page HTML.
    """
    fetches = pages.where(F.col("http_status") == 200).select(
        "url",
        "fetched_at",
        "fetch_id",
        extract_href_attributes(F.col("html")).alias("attributes"),
    )
    latest_fetches = get_first_per_group(
        fetches, ["url"], [F.desc("fetched_at"), F.desc("fetch_id")]
    )
    return latest_fetches.select(
        "url", F.posexplode("attributes").alias("position", "attribute")
    ).select(
        "url",
        (F.col("position") + 1).alias("link_no"),
        parse_href_value(F.col("attribute")).alias("href"),
    )


def find_latest_years(links: DataFrame) -> DataFrame:
    """Return the latest year and its folder URL for each page that links to year folders."""
    return (
        links.where(F.col("href").rlike(_YEAR_LINK_PATTERN))
        .groupBy(F.col("url").alias("root_url"))
        .agg(F.max(F.substring("href", 1, 4).try_cast("int")).alias("latest_year"))
        .withColumn("year_url", F.concat("root_url", "latest_year", F.lit("/")))
    )


def find_latest_archives(
    links: DataFrame, n_archives: int = 3, years_back: int = 10
) -> DataFrame:
    """Return each site's latest archives with their landing paths.

    Year pages list archives oldest first. If the latest year has fewer than `n_archives`, the rest come
    from earlier years, whose pages are used even if the root page does not link to them.
    """
    is_archive = F.col("href").endswith(".zip")
    links = materialize(links)
    years = F.sequence(F.col("latest_year") - years_back, "latest_year").cast(
        "array<string>"
    )
    year_pages = find_latest_years(links).select(
        "root_url", "latest_year", F.explode(years).alias("ano")
    )
    latest_per_page = get_top_k_per_group(
        links.where(is_archive), ["url"], [F.desc("link_no")], n_archives
    )
    candidates = year_pages.withColumn(
        "url", F.concat("root_url", "ano", F.lit("/"))
    ).join(latest_per_page, "url")
    order_by = [F.col("ano").cast("int").desc(), F.desc("link_no")]
    file_name = F.substring_index("href", "/", -1)
    quarter = F.substring(file_name, 1, 2)
    return get_top_k_per_group(
        candidates, ["root_url"], order_by, n_archives, rank="pick"
    ).select(
        "root_url",
        "pick",
        "latest_year",
        "ano",
        quarter.alias("trimestre"),
        F.concat("url", "href").alias("archive_url"),
        file_name.alias("file_name"),
        F.concat_ws("/", F.lit(LANDING_FOLDER), "ano", quarter, file_name).alias(
            "landing_path"
        ),
    )
