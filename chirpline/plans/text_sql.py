"""Reference SQL (DuckDB) stating the cleaning rules independently of Spark.

DuckDB's regex engine has no back-references, so runs of one character are
found by extracting maximal runs (``a+|b+|...| +``) and shortened by their
position in the list.  Java's ``\\s`` also matches U+000B, which DuckDB's
does not, so the white-space class is spelled out.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
# Maximal runs of one letter or of spaces.
RUNS = "(" + "|".join(f"{c}+" for c in "abcdefghijklmnopqrstuvwxyz") + "| +)"
STOP_WORDS = "(SELECT list(DISTINCT word) AS words FROM stop_words WHERE word IS NOT NULL)"


def _strip(expr: str, hashtags: bool = True) -> str:
    """Lower-case, glue lines, drop reposts, mentions, (hashtags) and URLs."""
    steps = [r"'\n', ''", rf"'rt{WS}+', ''", rf"'{WS}+@\w+', ''", r"'@\w+', ''"]
    if hashtags:
        steps += [rf"'{WS}+#\w+', ''", r"'#\w+', ''"]
    # Scheme, slashes and path written out one alternative at a time.
    steps += [r"'(https|http|htt)(://|//)([A-Za-z0-9_]|/|%|\.|-)+', ''"]
    out = f"lower({expr})"
    for step in steps:
        out = f"regexp_replace({out}, {step}, 'g')"
    return out


def tokens_sql(expr: str) -> str:
    """Kept tokens of the standard profile (needs ``words`` in scope)."""
    return (f"list_filter(string_split_regex({_strip(expr)}, '\\W+'), "
            f"lambda x: regexp_full_match(x, '[a-zA-Z]+') AND NOT list_contains(words, x))")


def cleaned_rows(source: str, expr: str, keep: list[str], light: bool = False) -> str:
    """``SELECT keep..., text FROM source`` with ``text`` the cleaned ``expr``.

    Runs are extracted once per row in a subquery, so shortening them by
    position stays linear.  The standard profile needs ``words`` in scope.
    """
    cols = ", ".join(keep)
    if light:
        squeezed = f"regexp_replace({_strip(expr, hashtags=False)}, '[^a-zA-Z ]', '', 'g')"
        shorten = "CASE WHEN i = len(_r) AND length(x) >= 2 THEN '' ELSE x[1] END"
    else:
        squeezed = f"array_to_string({tokens_sql(expr)}, ' ')"
        shorten = ("CASE WHEN i = len(_r) THEN x[1] WHEN length(x) >= 4 THEN x[1] "
                   "WHEN length(x) >= 2 THEN x[1:2] ELSE x END")
    inner = f"SELECT {cols}, {expr} AS _raw, {squeezed} AS _j FROM {source}"
    runs = f"SELECT *, regexp_extract_all(_j, '{RUNS}') AS _r FROM ({inner}) _a"
    text = (f"CASE WHEN _raw IS NULL THEN NULL WHEN length(_j) = 1 THEN '' "
            f"ELSE array_to_string(list_transform(_r, lambda x, i: {shorten}), '') END")
    return f"SELECT {cols}, {text} AS text FROM ({runs}) _b"


def java_trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def numeric_id_sql(expr: str) -> str:
    return f"TRY_CAST({expr} AS DECIMAL(38,0))"
