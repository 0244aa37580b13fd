"""Standard URL filtering rules."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.tables import literal_table
from orderlake.llm.url_filter import pattern_rules, site_rules

# Per-site crawl policy: (verdict, host, path prefix).
SITES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Words that mark a host as gambling, adult, pill-selling, advertising or spam.
UNWANTED_HOST_WORDS = (
    "casino poker bets betting adult porn xxx escort pills viagra ads adserver spam warez"
).split()

# Pages without prose content: login forms, admin pages, checkouts and executables.
UNWANTED_PAGES = (
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/checkout^",
    ".exe|",
    ".apk|",
)


def standard_rules(spark: SparkSession) -> DataFrame:
    """Build the site policy rules, plus host and page blocklist patterns for all other sites."""
    sites = [dict(zip(("verdict", "host", "path"), site)) for site in SITES]
    templates = ("||{}.", "||{}-", "-{}.*/")
    host_patterns = [
        template.format(word) for word in UNWANTED_HOST_WORDS for template in templates
    ]
    patterns = [
        {"pattern": pattern, "verdict": "block"}
        for pattern in (*host_patterns, *UNWANTED_PAGES)
    ]
    by_site = site_rules(
        literal_table(spark, sites, "verdict:string,host:string,path:string")
    )
    by_pattern = pattern_rules(
        literal_table(spark, patterns, "pattern:string,verdict:string")
    )
    return by_site.unionByName(by_pattern)
