"""Apply URL allow and block rules using a broadcast trie over reversed host labels and path segments.

A lookup takes one step per host label and path segment, regardless of the number of rules.
"""

from collections.abc import Iterable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import map_rows, with_struct_fields
from tickloom.llm.side_tables import scan_with_broadcast_index

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Reserved trie keys, distinct from labels and segments: the host's path trie, and the rules that end at the node.
_PATHS, _RULES = 0, 1


def url_host(url: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    max_rule_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path, or null) and the ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. A null path matches all paths, and rules without a host are ignored. The
    longest rule takes precedence; ties go to ``block``, then to the rule that sorts last.

    Unmatched URLs get the ``default`` verdict. This includes null URLs and those without ``://``, whose host and path
    are empty. Long URLs are not truncated, duplicate rows get the same result, empty input produces empty output, and
    existing columns with the output names are replaced.

    Rule sets larger than ``max_rule_bytes`` are partitioned across multiple tries, with the same result.
    """

    def apply_trie(urls_df: DataFrame, trie: Broadcast) -> DataFrame:
        def resolve_verdict(
            host: str, path: str, rule: str | None, verdict: str
        ) -> tuple[str | None, str]:
            return max(
                [(rule, verdict), *_match_rules(trie.value, host, path)],
                key=_precedence,
            )

        input_cols = map(F.col, ["host", "path", "rule", "verdict"])
        return with_struct_fields(
            urls_df,
            map_rows(resolve_verdict, "rule string, verdict string", *input_cols),
        )

    default_cols = {
        "rule": F.lit(None).cast("string"),
        "verdict": F.lit(_validate_verdict(default)),
    }
    parsed_df = df.withColumns(
        {"host": url_host(url), "path": url_path(url), **default_cols}
    )
    rules_df = rules.filter(F.col("host") != "").select(
        "verdict", _ascii_lower(F.col("host")), F.coalesce("path", F.lit(""))
    )
    return scan_with_broadcast_index(
        parsed_df,
        rules_df.toDF("verdict", "host", "path"),
        _build_trie,
        apply_trie,
        max_rule_bytes,
    )


def _extract_url_part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")
    return verdict


def _precedence(decision: tuple[str | None, str]) -> tuple[int, bool, str]:
    rule, verdict = decision
    return len(rule or ""), verdict == BLOCK, rule or ""


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie of nested dicts. A rule's last path segment is matched as a prefix, so it is indexed by length."""
    root: dict = {}
    for verdict, host, path in rules:
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _RULES,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        decision = host + path, _validate_verdict(verdict)
        node[last_segment] = max(
            node.get(last_segment, decision), decision, key=_precedence
        )
    return root


def _match_rules(node: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    for label in reversed(host.split(".")):
        if not (node := node.get(label)):
            return
        if _PATHS in node:
            yield from _match_path_rules(node[_PATHS], path)


def _match_path_rules(node: dict, path: str) -> Iterator[tuple[str, str]]:
    for segment in path.split("/"):
        for length, decisions in node.get(_RULES, {}).items():
            if segment[:length] in decisions:
                yield decisions[segment[:length]]
        if not (node := node.get(segment)):
            return
