"""Sets of open bills or invoices that add up to a payment although they skip others, such as a disputed one.

Among enough documents some set adds up to any amount, so an unlimited search would find only coincidences. A
payment is tried against every subset of the ``reach`` documents of its party that are nearest before it, which for
most parties are all of them, and against every pair of one of those with a document of any age. The work per payment
is thus bounded however large a party is. Of the sets that fit, the one least likely to fit by chance is chosen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.merge import stack

PARTY_KEY = ("tenant", "is_outgoing", "party_id")
SEARCH_WINDOW_SIZE = 20
_PAYMENT_COLUMNS = (*PARTY_KEY, "row_id", "txn_date", "size")


def find_subset_sum_matches(
    payments: DataFrame, documents: DataFrame, reach: int = SEARCH_WINDOW_SIZE
) -> DataFrame:
    """For each payment that two or more ``documents`` add up to, a row per document of the most convincing set.

    ``payments`` has the party's columns, ``row_id``, ``txn_date`` and a positive ``size``; ``documents`` has the
    party's columns, ``doc_date``, ``doc_txn_id``, ``entity`` and a positive ``open_amount``. ``coincidences`` is
    a rough estimate of how many sets as simple as this one would fit by chance.
    """
    payments, documents = (
        rows.filter("party_id IS NOT NULL") for rows in (payments, documents)
    )
    payments, documents = _assign_search_windows(
        payments.select(*_PAYMENT_COLUMNS), documents, reach
    )
    places = payments.withColumn("number", F.explode(F.sequence("first", "last")))
    near = materialize(
        join_dimension(
            places,
            documents.select(*PARTY_KEY, "number", "open_amount"),
            [*PARTY_KEY, "number"],
        )
    )

    # Sums spread over about as many values as the payment has cents, or dollars if it is a round amount.
    values = F.expr("double(size) * IF(size = floor(size), 1, 100)")
    found = stack(
        [_search_window_subsets(near, reach), _match_distant_pairs(near, documents)]
    )
    best = keep_first(
        found, ["row_id"], ["rivals", F.desc(F.array_min("numbers")), "numbers"]
    )
    members = best.select(
        *_PAYMENT_COLUMNS,
        (F.col("rivals") / values).alias("coincidences"),
        F.explode("numbers").alias("number"),
    )
    return join_dimension(members.drop("size"), documents, [*PARTY_KEY, "number"]).drop(
        "number"
    )


def _assign_search_windows(
    payments: DataFrame, documents: DataFrame, reach: int
) -> tuple[DataFrame, DataFrame]:
    """Number each party's documents by date, and give each payment the ``first`` and ``last`` within its reach.

    A window holds one day of a party, or one row for each of its days. A payment without a date counts as the latest.
    """
    day = [*PARTY_KEY, "doc_date"]
    payments = payments.withColumn(
        "doc_date", F.coalesce("txn_date", F.expr("DATE '9999-12-31'"))
    )
    of_party = Window.partitionBy(*PARTY_KEY)
    days = materialize(
        stack([payments.select(*day), documents.select(*day, "open_amount")])
        .groupBy(*day)
        .agg(F.count("open_amount").alias("on_day"))
        .withColumn("through", F.sum("on_day").over(of_party.orderBy("doc_date")))
        .withColumn("in_all", F.sum("on_day").over(of_party))
        .filter("in_all > 1")
    )
    place = F.row_number().over(
        Window.partitionBy(*day).orderBy("doc_txn_id", "entity")
    )
    placed = join_dimension(documents.withColumn("place", place), days, day, "inner")
    last = f"greatest(through, least(in_all, {reach}))"
    return (
        join_dimension(payments, days, day, "inner").selectExpr(
            *_PAYMENT_COLUMNS,
            "in_all",
            f"greatest({last} - {reach} + 1, 1) AS first",
            f"{last} AS last",
        ),
        materialize(
            placed.selectExpr(*documents.columns, "through - on_day + place AS number")
        ),
    )


def _search_window_subsets(near: DataFrame, reach: int) -> DataFrame:
    """Meet in the middle: what a subset of the earlier half leaves open must be the sum of a subset of the later.

    A sum's position in its list, read in binary, tells its documents. The ``rivals`` of a set are those that have as
    few documents, or that skip as few between their first and last.
    """

    def sums_of(amounts: str) -> Column:
        # Sums stop just above the payment, so they cannot overflow.
        doubled = "(sums, amount) -> concat(sums, transform(sums, each -> least(each + amount, cents + 1)))"
        return F.expr(f"aggregate({amounts}, array(0L), {doubled})")

    in_order = F.expr(
        "sort_array(collect_list(struct(number, bigint(open_amount * 100) AS cents))).cents"
    )
    ways = F.lit(
        [float(math.comb(n, k)) for n in range(reach + 1) for k in range(reach + 1)]
    )
    chosen = "array_position(earlier, cents - rest) - 1 + shiftleft(array_position(later, rest) - 1, half)"
    told_by = "int(least(size(numbers), array_max(numbers) - array_min(numbers) + 3 - size(numbers), half))"
    return (
        near.groupBy(*_PAYMENT_COLUMNS, "first")
        .agg(
            in_order.alias("amounts"),
            F.expr("int(count(*)) AS n"),
            F.expr("int(count(*) div 2) AS half"),
        )
        .withColumn("cents", F.expr("bigint(size * 100)"))
        .withColumns(
            {
                "earlier": sums_of("slice(amounts, 1, half)"),
                "later": sums_of("slice(amounts, half + 1, n)"),
            }
        )
        .withColumn("left_open", F.expr("transform(earlier, each -> cents - each)"))
        .withColumn(
            "chosen",
            F.expr(
                f"explode(transform(array_intersect(left_open, later), rest -> {chosen}))"
            ),
        )
        .filter("bit_count(chosen) > 1")
        .withColumn(
            "numbers",
            F.expr(
                "filter(sequence(first, first + n - 1), (_, bit) -> getbit(chosen, bit) = 1)"
            ),
        )
        .select(
            *_PAYMENT_COLUMNS,
            "numbers",
            F.get(ways, F.expr(f"n * {reach + 1} + {told_by}")).alias("rivals"),
        )
    )


def _match_distant_pairs(near: DataFrame, documents: DataFrame) -> DataFrame:
    """Join what each near document leaves open to the party's oldest and newest document of that amount."""
    by_amount = documents.groupBy(*PARTY_KEY, F.col("open_amount").alias("rest")).agg(
        F.min("number").alias("oldest"), F.max("number").alias("newest")
    )
    rest = (F.col("size") - F.col("open_amount")).cast(
        by_amount.schema["rest"].dataType
    )
    return (
        join_dimension(
            near.filter("in_all > last - first + 1").withColumn("rest", rest),
            by_amount,
            [*PARTY_KEY, "rest"],
            "inner",
        )
        .filter("oldest < first OR newest > last")
        .selectExpr(
            *_PAYMENT_COLUMNS,
            "array(number, IF(oldest < first, oldest, newest)) AS numbers",
            "double(in_all * (last - first + 1)) AS rivals",
        )
    )
