"""DuckDB SQL fragments shared by the jobs' reference queries."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(expr: str) -> str:
    """Return an expression that lowercases ASCII letters only."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalised(name_col: str) -> str:
    """Return an expression that strips trailing dots and lowercases ASCII letters."""
    return ascii_lower(f"rtrim({name_col}, '.')")


def label_count(name: str) -> str:
    """Return an expression for the number of labels in a name."""
    return f"len(string_split({name}, '.'))"


def last_labels(name: str, count: int | str) -> str:
    """Return an expression for the last ``count`` labels. The name must have at least that many."""
    start_index = f"{label_count(name)} - ({count}) + 1"
    return (
        f"coalesce(array_to_string(string_split({name}, '.')[{start_index}:], '.'), '')"
    )


def time_bucket_start(ts: str, seconds: int) -> str:
    """Return an expression that floors a timestamp to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch_us({ts}) / {seconds}e6) * {seconds})"


def utc_day(ts: str) -> str:
    """Return an expression for the UTC date of a timestamp."""
    return f"CAST({ts} AT TIME ZONE 'UTC' AS DATE)"


def below_suffixes(level: int = 2, source: str = "packet_log") -> str:
    """Return a subquery of packets with over ``level`` labels, adding ``name`` and ``suffix``."""
    return f"""(
        SELECT *, {last_labels("name", level)} AS suffix
        FROM (SELECT *, rtrim(dns_qname, '.') AS name FROM {source})
        WHERE {label_count("name")} > {level})"""


def in_domains(source: str = "packet_log", name_col: str = "dns_qname") -> str:
    """Return a subquery of rows with 2+ labels, adding normalised ``name`` and ``domain``."""
    return f"""(
        SELECT *, {last_labels("name", 2)} AS domain
        FROM (SELECT *, {normalised(name_col)} AS name FROM {source})
        WHERE {label_count("name")} >= 2)"""


def suffix_scores(level: int = 2, source: str = "packet_log") -> str:
    """Return a subquery that computes ``packets``, ``names`` and ``entropy`` per suffix."""
    return f"""(
        SELECT suffix, count(*) AS packets, count(DISTINCT name) AS names, entropy(name) AS entropy
        FROM {below_suffixes(level, source)} GROUP BY suffix)"""


def rank_within(*partition_cols: str) -> str:
    """Return an expression that ranks suffixes by entropy, within ``partition_cols`` if given."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY round(entropy, 6) DESC, suffix) AS INT)"


def arrived_within(hours: int) -> str:
    """Return a predicate for rows that arrived zero to ``hours`` hours after their event time."""
    return f"epoch_us(arrived_at) - epoch_us(ts) BETWEEN 0 AND {hours * 3_600_000_000}"


def matches_list_entry(name: str, ts: str) -> str:
    """Return a predicate matching a normalised name to a ``domain_lists`` entry valid at ``ts``."""
    listed_name = normalised("listed_name")
    return f"""{listed_name} <> '' AND ({name} = {listed_name} OR ends_with({name}, '.' || {listed_name}))
        AND coalesce(valid_from <= {ts}, true) AND coalesce({ts} < valid_to, true)"""


DEPTH = f"""CAST(CASE WHEN regexp_full_match(dns_qname, '[.]+') THEN 0
    ELSE {label_count("rtrim(dns_qname, '.')")} END AS INT)"""

ON_TIME_PACKETS = f"(SELECT * FROM packet_log WHERE {arrived_within(6)})"

ANSWER_RECORDS = "(SELECT *, unnest(dns_answers, recursive := true) FROM packet_log)"

# Join condition that matches response ``r`` to query ``q``.
RESPONSE_MATCH_CONDITION = f"""r.dns_is_response AND r.src = q.dst AND r.dst = q.src
    AND r.src_port = q.dst_port AND r.dst_port = q.src_port AND r.dns_txid = q.dns_txid
    AND {normalised("r.dns_qname")} = {normalised("q.dns_qname")}
    AND epoch_us(r.ts) - epoch_us(q.ts) BETWEEN 0 AND 5000000"""

DOMAIN_LABELS = """(
    SELECT domain_name AS domain, verdict AS label FROM domain_verdicts WHERE verdict IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY domain_name ORDER BY reviewed_at DESC, verdict_id DESC) = 1)"""
