"""Reconciling sign-ups with broker accounts, and the registration reports.

E-mail override rules are applied in ``seq`` order: each rule replaces every
address equal to its ``registrants_email`` with its ``ibkr_info_email``, so
rules chain (a to b, then b to c, sends a to c).  Chains are resolved inside the
rule table: each round doubles how far every rule looks ahead, so a chain of n
rules takes log2(n) rounds.  Accounts are then joined once with the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierboard.functions.columns import signif, trim_ws
from tierboard.operators.positions import ordered_positions
from tierboard.session import cut_lineage

# Spellings of the United States (compared lower-cased) and the canonical name.
COUNTRY_ALIASES = {"united states": "United States", "usa": "United States",
                   "u.s.": "United States", "us": "United States"}


def resolved_rules(rules: DataFrame) -> DataFrame:
    """email, final_email of every address that some complete rule replaces."""
    steps = (rules.filter(F.col("registrants_email").isNotNull() & F.col("ibkr_info_email").isNotNull())
             .groupBy(F.col("registrants_email").alias("email"), "seq")
             .agg(F.min("ibkr_info_email").alias("to")))
    later = steps.select(F.col("email").alias("_from"), F.col("seq").alias("_seq"))
    # The rule that applies next to what a rule writes: the first later one for that address.
    state = cut_lineage(
        steps.join(later, (F.col("to") == F.col("_from")) & (F.col("_seq") > F.col("seq")), "left")
        .groupBy("email", "seq", "to").agg(F.min("_seq").alias("next")))
    while not state.filter(F.col("next").isNotNull()).isEmpty():
        ahead = state.select(F.col("email").alias("_from"), F.col("seq").alias("_seq"),
                             F.col("to").alias("_to"), F.col("next").alias("_next"))
        state = cut_lineage(
            state.join(ahead, (F.col("to") == F.col("_from")) & (F.col("next") == F.col("_seq")), "left")
            .select("email", "seq", F.coalesce("_to", "to").alias("to"), F.col("_next").alias("next")))
    return state.groupBy("email").agg(F.min(F.struct("seq", "to"))["to"].alias("final_email"))


def fold_email_rules(emails: DataFrame, rules: DataFrame) -> DataFrame:
    """email, final_email of every distinct address after applying the rules in ``seq`` order."""
    return (emails.select("email").filter(F.col("email").isNotNull()).distinct()
            .join(resolved_rules(rules), "email", "left")
            .select("email", F.coalesce("final_email", "email").alias("final_email")))


def clean_accounts(latest: DataFrame, rules: DataFrame) -> DataFrame:
    """Latest account records with override rules applied and ignored accounts dropped."""
    mapping = resolved_rules(rules)
    ignored = rules.filter(F.col("ignore").isNotNull()).select(
        F.col("ignore").alias("account_id")).distinct()
    remapped = latest.join(mapping, latest["primary_email"] == mapping["email"], "left").select(
        "account_id", "name", "master_name",
        F.coalesce("final_email", "primary_email").alias("primary_email"))
    return remapped.join(ignored, "account_id", "left_anti")


def match_entries(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (account, entry) pair sharing an e-mail exactly; null never matches."""
    return (accounts.filter(F.col("primary_email").isNotNull())
            .join(entries.filter(F.col("email").isNotNull()),
                  F.col("primary_email") == F.col("email"), "inner"))


def invite_batches(emails: DataFrame, size: int = 10, sep: str = ", ") -> DataFrame:
    """Comma-joined batches of ``size`` sorted addresses, with the total on every row."""
    distinct = emails.filter(F.col("email").isNotNull()).select("email").distinct()
    numbered = ordered_positions(distinct, [], [F.col("email").asc()], out="_p",
                                 group_counts={"total": None})
    return (numbered.groupBy((F.floor((F.col("_p") - 1) / size) + 1).cast("int").alias("batch"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_addresses"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_p", "email"))),
                                          lambda x: x["email"]), sep).alias("addresses"),
                 F.max("total").cast("bigint").alias("total"))
            .orderBy("batch"))


def canonical(c: Column, aliases: Mapping[str, str]) -> Column:
    """Trim; a lower-cased value that is an alias key becomes its canonical name."""
    t = trim_ws(c)
    if not aliases:
        return t
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in (kv[0].lower(), kv[1])])
    return F.coalesce(F.try_element_at(lookup, F.lower(t)), t)


def work_situation(fields: Sequence[Column], sep: str = ", ") -> Column:
    """Non-null, non-empty checkbox values joined; null when none is set."""
    kept = F.array_compact(F.array(*[F.when(f != "", f) for f in fields]))
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def share(part: Column, total: Column, digits: int = 3) -> Column:
    return F.when(total > 0, signif(part / total, digits))
