"""Suggest the open documents that an unexplained bank posting most likely settles.

Matching avoids a cross join of postings and documents and applies no date cutoff. Both sides are numbered in
date order within each match key, and an as-of join on those numbers assigns each posting a distinct document.
Contiguous ranges of documents are matched using running totals per party and day, non-contiguous sets using a
subset-sum search (:mod:`tallybarn.banking.subsets`), and partial payments using the maximum open amount per party
and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.accounting.accounts import filter_bank_accounts, flag_accounts
from tallybarn.accounting.documents import (
    get_latest_documents,
    filter_by_entity,
    sum_posting_lines,
)
from tallybarn.accounting.settlements import SETTLED_ENTITIES, extract_payment_ids
from tallybarn.banking.subsets import PARTY_KEY, find_subset_sum_matches
from tallybarn.functions.keys import document_number, prefix_with_tenant
from tallybarn.functions.money import MONEY_TYPE, negate_if
from tallybarn.operators.concurrency import run_concurrently
from tallybarn.operators.dedupe import keep_last
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack
from tallybarn.operators.ordered import match_as_of

# Document types that move cash directly, unlike bills and invoices, which need a separate payment.
SELF_SETTLING_ENTITIES = ("Purchase", "Deposit", "SalesReceipt")
OUTGOING_ENTITIES = ("Bill", "Purchase")
# Single-document match methods, as (fields that must match the posting, confidence).
# A party-only match is a partial payment if any of the party's documents is large enough. Otherwise it is a payment
# on account, which is suggested only as a fallback.
SINGLE_MATCH_METHODS = {
    "number_and_amount": (("doc_number", "size"), 1.0),
    "party_and_amount": (("party_id", "size"), 0.9),
    "party_and_number": (("party_id", "doc_number"), 0.7),
    "amount_only": (("size",), 0.3),
    "number_only": (("doc_number",), 0.25),
    "part_payment": (("party_id",), 0.2),
}
STATEMENT_MATCH_CONFIDENCE = 0.8
# Maximum confidence of a subset-sum match. It is halved when the expected number of chance matches is 0.25.
SUBSET_MATCH_CONFIDENCE = 0.75
# Scores decay with the days between posting and document: by 12.5% at this delay, and always by less than 25%.
TYPICAL_DELAY_DAYS = 60
_POSTING_COLUMNS = (
    "row_id",
    "tenant",
    "txn_date",
    "txn_type",
    "txn_id",
    "party_id",
    "amount",
)
_DOCUMENT_COLUMNS = ("entity", "doc_txn_id", "doc_date", "open_amount")


def find_open_documents(
    documents: DataFrame,
    bank_postings: DataFrame,
    unexplained_postings: DataFrame,
    chart_of_accounts: DataFrame,
) -> DataFrame:
    """Return current documents not settled by an explained payment, with the outstanding amount as ``size``.

    For a bill or invoice linked to such a payment, only its balance is open. Any other document type is
    open if it references a bank account and no explained bank posting has its id.
    """
    requires_payment = F.col("entity").isin(*SETTLED_ENTITIES)
    payer = F.get(F.array_compact("doc_lines.deposit.party_ref"), 0)
    amount = negate_if(
        F.coalesce("total_amt", sum_posting_lines().try_cast(MONEY_TYPE)),
        F.col("credit"),
    )
    latest_docs = materialize(
        get_latest_documents(
            filter_by_entity(documents, (*SETTLED_ENTITIES, *SELF_SETTLING_ENTITIES)),
            F.col("txn_date").alias("doc_date"),
            document_number("doc_number").alias("doc_number"),
            prefix_with_tenant(
                F.coalesce("vendor_ref", "customer_ref", "party_ref", payer)
            ).alias("party_id"),
            prefix_with_tenant("bank_account_ref").alias("acc_id"),
            amount.alias("amount"),
            "balance",
            F.when(requires_payment, extract_payment_ids())
            .otherwise(F.array("doc_id"))
            .alias("settled_by"),
        )
    )
    links = latest_docs.select(
        "tenant", "entity", "doc_seq", F.explode("settled_by").alias("txn_id")
    )
    links = join_dimension(
        links.withColumn("txn_id", prefix_with_tenant("txn_id")),
        unexplained_postings,
        ["txn_id"],
        "left_anti",
    )
    posted_txns = (
        bank_postings.select("txn_id").distinct().withColumn("is_posted", F.lit(True))
    )
    settled_docs = (
        join_dimension(links, posted_txns, ["txn_id"])
        .filter(requires_payment | F.col("is_posted"))
        .select("doc_seq")
        .distinct()
    )
    outstanding = F.when(
        F.col("is_settled"), F.when(requires_payment, F.col("balance"))
    ).otherwise(F.col("amount"))
    eligible_docs = flag_accounts(
        latest_docs, filter_bank_accounts(chart_of_accounts), "on_bank"
    ).filter(requires_payment | F.col("on_bank"))
    return (
        join_dimension(
            eligible_docs,
            settled_docs.withColumn("is_settled", F.lit(True)),
            ["doc_seq"],
        )
        .filter(outstanding != 0)
        .select(
            "tenant",
            (F.col("entity").isin(*OUTGOING_ENTITIES) == (outstanding > 0)).alias(
                "is_outgoing"
            ),
            "party_id",
            "doc_number",
            F.abs(outstanding).alias("size"),
            "entity",
            prefix_with_tenant("doc_id").alias("doc_txn_id"),
            "doc_date",
            F.abs(outstanding).alias("open_amount"),
        )
    )


def extract_memo_doc_numbers(memo_col: str = "memo") -> Column:
    """Extract the memo tokens that contain a digit and normalize them as candidate document numbers."""
    tokens = F.regexp_extract_all(
        memo_col, F.lit(r"[\p{L}\d]++(?:[-/.][\p{L}\d]++)*+"), 0
    )
    return F.transform(
        F.array_distinct(F.filter(tokens, lambda token: token.rlike(r"\d"))),
        lambda token: document_number(token),
    )


def suggest_matches(
    postings: DataFrame, documents: DataFrame, doc_numbers: Column
) -> DataFrame:
    """Return ranked suggestions per posting, one row per document; an unmatched posting gets one row with nulls.

    ``doc_numbers`` is the array of document numbers a posting references. ``score`` is the confidence of the
    ``method``, discounted slightly for the delay. The documents of a ``statement`` or ``scattered_set`` match sum to
    the posting and share a ``suggestion_rank``, as do documents matched by different numbers on the same posting.
    """
    postings_to_match = postings.filter("amount <> 0").select(
        "row_id",
        "tenant",
        "party_id",
        "txn_date",
        (F.col("amount") < 0).alias("is_outgoing"),
        F.abs("amount").alias("size"),
        doc_numbers.alias("doc_numbers"),
    )
    documents = materialize(documents)
    single_matches = materialize(_match_single_documents(postings_to_match, documents))
    remaining_postings = join_dimension(
        postings_to_match,
        single_matches.filter(F.col("trust") > STATEMENT_MATCH_CONFIDENCE),
        ["row_id"],
        "left_anti",
    )
    statement_matches, subset_matches = run_concurrently(
        postings.sparkSession,
        lambda: materialize(_match_statements(remaining_postings, documents)),
        lambda: _match_document_subsets(remaining_postings, documents),
    )
    delay_days = F.abs(F.datediff("txn_date", "last_date"))
    score = F.round(
        F.col("trust") * (1 - delay_days / (4 * (delay_days + TYPICAL_DELAY_DAYS))), 4
    )

    # Window partitions stay small: each holds one posting's suggestions, a few per method and referenced number.
    rank_window = Window.partitionBy("row_id").orderBy(
        F.col("method") == "on_account", F.desc("score"), "method"
    )
    ranked = materialize(
        stack(
            [
                single_matches,
                statement_matches,
                join_dimension(
                    subset_matches, statement_matches, ["row_id"], "left_anti"
                ),
            ]
        )
        .withColumn("score", F.max(score).over(Window.partitionBy("row_id", "method")))
        .withColumn("suggestion_rank", F.dense_rank().over(rank_window))
        .filter("method <> 'on_account' OR suggestion_rank = 1")
    )
    suggestion_cols = ["row_id", "suggestion_rank", "method", "score"]
    statement_days = ranked.filter("method = 'statement'").select(
        *suggestion_cols,
        *PARTY_KEY,
        F.explode(F.sequence("first_date", "last_date")).alias("doc_date"),
    )
    suggestions = stack(
        df.select(*suggestion_cols, *_DOCUMENT_COLUMNS)
        for df in (
            ranked.filter("method <> 'statement'"),
            statement_days.join(
                _filter_bills_and_invoices(documents), [*PARTY_KEY, "doc_date"]
            ),
        )
    )
    posting_cols = [name for name in _POSTING_COLUMNS if name in postings.columns]
    return join_dimension(postings.select(*posting_cols), suggestions, ["row_id"])


def _filter_bills_and_invoices(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("entity").isin(*SETTLED_ENTITIES))


def _match_single_documents(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Match a document per posting, method and referenced number, keeping the best method for each matched pair."""
    methods = F.array(
        *[
            F.struct(
                F.lit(method).alias("method"),
                F.concat(
                    *[
                        F.concat(F.col(field).cast("string"), F.lit("|"))
                        for field in fields
                    ]
                ).alias("shared"),
                F.lit(confidence).alias("trust"),
            )
            for method, (fields, confidence) in SINGLE_MATCH_METHODS.items()
        ]
    )
    keys = ["tenant", "is_outgoing", "method", "shared"]
    candidates = (
        documents.select("*", F.inline(methods))
        .filter(
            F.isnotnull("shared")
            & (
                (F.col("method") != "part_payment")
                | F.col("entity").isin(*SETTLED_ENTITIES)
            )
        )
        .select(*keys, *_DOCUMENT_COLUMNS)
    )
    # Match on amount or number alone only when the posting has no party that could contradict the match.
    keyed_postings = (
        postings.withColumn("doc_number", F.explode_outer("doc_numbers"))
        .select("*", F.inline(methods))
        .filter(
            "shared IS NOT NULL AND (method NOT IN ('amount_only', 'number_only') OR party_id IS NULL)"
        )
        .select(*keys, "row_id", "txn_date", "size", "trust")
        .distinct()
    )
    matches = materialize(
        match_as_of(
            keyed_postings,
            candidates,
            keys,
            ("txn_date", "row_id"),
            ("doc_date", "doc_txn_id", "entity"),
        )
    )
    exceeds_open_amount = F.expr("method = 'part_payment' AND open_amount < size")
    covering_matches = _find_nearest_covering_document(
        matches.filter(exceeds_open_amount).drop(*_DOCUMENT_COLUMNS),
        candidates.filter("method = 'part_payment'"),
        keys,
    )
    return keep_last(
        stack([matches, covering_matches]),
        ["row_id", "entity", "doc_txn_id"],
        ["trust"],
    ).select(
        "row_id",
        "txn_date",
        F.when(exceeds_open_amount, "on_account")
        .otherwise(F.col("method"))
        .alias("method"),
        "trust",
        *_DOCUMENT_COLUMNS,
        F.col("doc_date").alias("last_date"),
    )


def _find_nearest_covering_document(
    postings: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    """Find the latest document on or before each posting's date that covers its amount, or else the next one.

    The date is selected using daily maximum amounts, so the join is bounded by the number of days, not documents.
    Postings that select the same date are paired with its documents in descending amount order, falling back to the
    largest document when the paired one is too small.
    """
    day_keys = [*keys, "doc_date"]
    day_window = Window.partitionBy(*day_keys)
    amount_rank = F.row_number().over(
        day_window.orderBy(F.desc("open_amount"), "doc_txn_id", "entity")
    )
    candidates = materialize(candidates.withColumn("place", amount_rank))
    daily_max = candidates.filter("place = 1").drop("place")
    prior_doc_date = F.when(F.col("doc_date") <= F.col("txn_date"), F.col("doc_date"))
    ranked_postings = (
        join_dimension(postings, daily_max, keys, "inner")
        .filter("open_amount >= size")
        .groupBy(*postings.columns)
        .agg(F.coalesce(F.max(prior_doc_date), F.min("doc_date")).alias("doc_date"))
        .withColumn(
            "place",
            F.row_number().over(
                day_window.orderBy(F.desc("size"), "txn_date", "row_id")
            ),
        )
    )
    paired_by_rank = join_dimension(
        ranked_postings,
        candidates.select(*day_keys, "place", "open_amount"),
        [*day_keys, "place"],
    )
    assigned = paired_by_rank.withColumn(
        "place", F.expr("if(open_amount >= size, place, 1)")
    ).drop("open_amount")
    return join_dimension(assigned, candidates, [*day_keys, "place"], "inner").drop(
        "place"
    )


def _match_document_subsets(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Match each posting to a possibly non-contiguous subset of bills or invoices that sums to its amount."""
    return find_subset_sum_matches(
        postings,
        _filter_bills_and_invoices(documents).select(*PARTY_KEY, *_DOCUMENT_COLUMNS),
    ).select(
        "row_id",
        "txn_date",
        F.lit("scattered_set").alias("method"),
        (SUBSET_MATCH_CONFIDENCE / (1 + 4 * F.col("coincidences"))).alias("trust"),
        *_DOCUMENT_COLUMNS,
        F.col("doc_date").alias("last_date"),
    )


def _match_statements(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Match each posting to a date span in which all the party's open bills or invoices sum to its amount.

    A span's sum is the difference of two running totals, so its start date is found with an equi-join. Each amount
    is checked against the party's daily totals, so the join is bounded by the number of days, not documents. Matching
    spans are assigned to the party's postings of that amount with an as-of join, as for single documents.
    """
    daily_totals = materialize(
        _filter_bills_and_invoices(documents)
        .filter("party_id IS NOT NULL")
        .groupBy(*PARTY_KEY, "doc_date")
        .agg(
            F.sum("open_amount").alias("day_total"), F.count("*").alias("day_documents")
        )
        .withColumn(
            "through",
            F.sum("day_total").over(Window.partitionBy(*PARTY_KEY).orderBy("doc_date")),
        )
    )
    span_starts = daily_totals.selectExpr(
        *PARTY_KEY, "through - day_total AS before", "doc_date AS first_date"
    )
    spans = (
        join_dimension(
            postings.select(*PARTY_KEY, "size").distinct(),
            daily_totals,
            PARTY_KEY,
            "inner",
        )
        .filter("size BETWEEN day_total AND through")
        .withColumn("before", F.expr("through - size"))
        .join(span_starts, [*PARTY_KEY, "before"])
        .filter(
            "first_date < doc_date OR (first_date = doc_date AND day_documents > 1)"
        )
        .selectExpr(*PARTY_KEY, "size", "first_date", "doc_date AS last_date")
    )
    # Postings with a null date sort last.
    posting_date = F.coalesce("txn_date", F.expr("DATE '9999-12-31'"))
    party_postings = (
        postings.filter("party_id IS NOT NULL")
        .drop("doc_numbers")
        .withColumn("asked_on", posting_date)
    )
    keys = [*PARTY_KEY, "size"]
    matches = match_as_of(
        party_postings,
        _assign_spans_to_postings(spans, party_postings, keys),
        keys,
        ("asked_on", "row_id"),
        ("last_date", "first_date"),
    )
    return matches.drop("asked_on").withColumns(
        {"method": F.lit("statement"), "trust": F.lit(STATEMENT_MATCH_CONFIDENCE)}
    )


def _assign_spans_to_postings(
    spans: DataFrame, postings: DataFrame, keys: list[str]
) -> DataFrame:
    """Greedily select up to one span per posting within each key, preferring spans that share no documents.

    Scanning in reverse date order, a span is selected if a posting is still unassigned and no selected span overlaps
    it. Remaining postings get later spans by the same rule, and then overlapping ones. Each collected array holds at
    most two entries per day.
    """
    posting_counts = postings.groupBy(*keys, F.col("asked_on").alias("last_date")).agg(
        F.count("*").alias("asked")
    )
    timelines = (
        stack([posting_counts, spans.withColumn("asked", F.lit(0))])
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("last_date", "asked", "first_date")), asc=False
            ).alias("events")
        )
    )
    spans_desc = F.filter("events", lambda event: event.asked == 0)

    def merge_event(state: Column, event: Column) -> Column:
        overlaps = F.exists(
            state.taken,
            lambda span: (span.first_date <= event.last_date)
            & (event.first_date <= span.last_date),
        )
        should_select = (
            (event.asked == 0) & (F.size(state.taken) < state.asked) & ~overlaps
        )
        selected = F.when(should_select, F.array_append(state.taken, event)).otherwise(
            state.taken
        )
        return F.struct(
            (state.asked + event.asked).alias("asked"), selected.alias("taken")
        )

    def pad_with_overlapping_spans(state: Column) -> Column:
        return F.slice(
            F.array_union(state.taken, spans_desc), 1, state.asked.cast("int")
        )

    initial_state = F.struct(
        F.lit(0).cast("long").alias("asked"), F.slice("events", 1, 0).alias("taken")
    )
    selected_spans = F.aggregate(
        F.concat("events", F.reverse(spans_desc)),
        initial_state,
        merge_event,
        pad_with_overlapping_spans,
    )
    return timelines.select(*keys, F.inline(selected_spans)).drop("asked")
