"""DuckDB expression fragments shared by the reference SQL of the jobs.

The reference SQL constants beside each job restate, in plain DuckDB SQL
over the same tables, what the job returns; the test suite compares the
two.  These fragments keep the Unicode rules identical across them.
"""

# Python's str.strip() white space as an RE2 class (same code points as
# tidings.functions.text.WHITE_SPACE_CLASS).
WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def tokens_sql(expr: str) -> str:
    """Lower-cased word tokens: each Han character, or a run of other letters/digits."""
    return rf"regexp_extract_all(lower({expr}), '\p{{Han}}|(?:[^\P{{L}}\p{{Han}}]|[^\P{{N}}\p{{Han}}])+')"
