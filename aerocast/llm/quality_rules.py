"""Quality rules kept as a ledger: every rule is evaluated once per document.

The ledger holds the measurements and one bit per failed rule. A policy is a set of rules, so
verdicts of any policy version, and what each of its rules removes on its own, come from the bits
without reading a text again. Everything runs as built-in expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RUN = 5  # words of a window that counts as repeated when it occurs twice

# Rule name -> SQL condition over the measurements under which a document fails. Bits follow this
# order; new rules go to the end, so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 10",
    "repeated_runs": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "exclamations": "4 * n_exclamations > n_words",
}

POLICIES = {
    "base": ("few_words", "repeated_runs"),
    "v1": ("few_words", "repeated_runs", "symbols"),
    "v2": tuple(RULES),
    # Without the rules on the length of words, which texts in scripts without spaces fail.
    "v3": ("few_words", "repeated_runs", "symbols", "repeated_lines", "exclamations"),
}
CURRENT = "v3"


def _without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame) -> DataFrame:
    """`docs` without its text, with one column per measurement; a null text has no words."""
    others = [c for c in docs.columns if c != "text"]
    text = docs.select(*others, F.coalesce("text", F.lit("")).alias("_text"))
    words = text.withColumn("_words", F.expr(r"transform(filter(split(_text, '[\\x20\\x09-\\x0D]+'), w -> w != ''), w -> xxhash64(w))"))
    lines = words.withColumn("_lines", F.transform(F.filter(F.split("_text", "\n"), lambda x: F.translate(x, SPACE, "") != ""), lambda x: F.xxhash64(x)))
    runs = lines.withColumn(
        "_runs",
        F.slice(
            F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, RUN)])),
            1,
            F.greatest(F.size("_words") - (RUN - 1), F.lit(0)),
        ),
    )
    # Only texts with a run that occurs twice go on to find the places.
    again = runs.withColumn("_again", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.col("_runs")))
    placed = again.withColumn("_placed", F.sort_array(F.transform("_again", lambda h, i: F.struct(h.alias("run"), i.alias("at")))))
    same = lambda x, i: F.coalesce(F.get("_placed", i)["run"] == x["run"], F.lit(False))
    starts = placed.withColumn(
        "_starts",
        F.sort_array(F.transform(F.filter("_placed", lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"])),
    )
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(RUN), F.coalesce(F.get("_starts", i + 1) - at, F.lit(RUN)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    size = lambda c: F.length(c).cast("long")
    return starts.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        size(_without("_text", SPACE)).alias("word_chars"),
        (size("_text") - size(_without("_text", SYMBOLS))).alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        (size("_text") - size(_without("_text", "!"))).alias("n_exclamations"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, the measurements, and `failed`, a bit for each failed rule.

    Args:
        docs: `doc_id` and `text`; other columns are ignored. Repeated rows give repeated results,
            a null doc_id stays null, and null, empty and blank texts fail `few_words` only.
    """
    bits = [F.when(F.coalesce(F.expr(failed), F.lit(False)), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    return measured(docs.select("doc_id", "text")).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """(policy, rule, n_failed, n_only): documents that each rule of each policy removes, and those
    that only it removes, so would stay without it. An empty ledger gives zeros."""
    sums, names = [], list(RULES)
    for policy, rules in POLICIES.items():
        hit = F.col("failed").bitwiseAND(F.lit(mask(policy)))
        for rule in rules:
            bit = 1 << names.index(rule)
            count = lambda condition: F.coalesce(F.sum(condition.cast("long")), F.lit(0))
            sums.append(
                F.struct(
                    F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                    count(hit.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"), count(hit == bit).alias("n_only"),
                )
            )
    return ledger.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))
