"""Order-dependent decisions in parallel rounds: funds of accounts, claims of keys.

A request is accepted when its sender can pay and no earlier accepted request
holds a live claim on its key. Both depend on the outcome of earlier requests.
Every round narrows that dependence in two steps:

* *funds*: running sums give bounds of the sender's balance before each open
  request. The open requests of an account are then gone through in order,
  and each decision counts at once for the next one;
* *claims*: running maxima give the latest expiry of sure and possible earlier
  claims, and the open requests of a key are gone through in the same way.

The earliest open request has only decided ones before it, so its bounds are
exact and every round decides at least that one. A round reads only what the
one before left open or newly accepted: older accepted requests are already
part of the balance and the claim expiry that each open request carries.

The rows of one account or key are cut into turns of ``TURN_ROWS`` rows by
rank. A turn starts from the running bounds, so that turns run side by side
and a busy account or a hot key never fills one task.

The rounds end early: what is left of any stream is soon a few chains of requests
that wait for each other. Once no more than ``LAST_ROWS`` are open, one task decides
them in order of arrival, whatever the size of the stream.

Amounts are whole cents in a long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators import prefix
from remitflow.session import reliable_checkpoint

# Open requests of one account or key that one task goes through in a round.
TURN_ROWS = 500_000
# Open requests that are few enough for one task to decide the rest.
LAST_ROWS = 10_000

OPEN, ACCEPTED, COUNTED, REFUSED = "U", "A", "P", "N"

WORK = (
    "seq long, acct_s string, acct_r string, cents long, moved long, base long, floor long, "
    "key string, exp long, held long, free boolean, funded boolean, st string"
)
WORK_COLUMNS = [part.split()[0] for part in WORK.split(", ")]


def _pay_in_order(batches):
    """Decide open requests sorted by account, turn and arrival from their balance bounds."""
    place, low, high, base_before, due_before = None, 0, 0, 0, 0
    for pdf in batches:
        states, funded = [], []
        for acct, turn, cents, moved, base, owed, due, floor, free in zip(
            *(pdf[c].tolist() for c in ("acct_s", "turn", "cents", "moved", "base", "owed", "due", "floor", "free"))
        ):
            if place != (acct, turn):
                place, low, high = (acct, turn), base - owed, base + due
            else:
                low += base - base_before
                high += base - base_before + due - due_before
            base_before, due_before = base, due
            low = max(low, floor)
            pays = low >= cents
            if high < cents:
                states.append(REFUSED)
            elif pays and free:
                states.append(ACCEPTED)
                low, high = low - moved, high - moved
            else:
                states.append(OPEN)
                low = max(low - moved, floor)
                if free:  # refused only if the balance is below the amount
                    high = max(high - moved, min(high, cents - 1))
            funded.append(pays)
        yield pdf.assign(st=states, funded=funded)[WORK_COLUMNS]


def _claim_in_order(batches):
    """Decide open requests sorted by key, turn and arrival from the claims before them."""
    place, taken, doubt = None, 0, 0
    for pdf in batches:
        states, frees, helds = [], [], []
        for key, turn, seq, exp, held, maybe, funded in zip(
            *(pdf[c].tolist() for c in ("key", "turn", "seq", "exp", "held", "maybe", "funded"))
        ):
            if place != (key, turn):
                place, taken, doubt = (key, turn), held, maybe
            taken = max(taken, held)
            free = taken <= seq and doubt <= seq
            if taken > seq:
                states.append(REFUSED)
            elif free and funded:
                states.append(ACCEPTED)
                taken = max(taken, exp)
            else:
                states.append(OPEN)
                doubt = max(doubt, exp)
            frees.append(free)
            helds.append(taken)
        yield pdf.assign(st=states, free=frees, held=helds)[WORK_COLUMNS]


def _decide_the_rest(batches):
    """Decide open requests sorted by arrival, from exact balances and claims before the first of them."""
    change, taken = {}, {}
    for pdf in batches:
        states = []
        for seq, sender, receiver, cents, moved, base, key, exp, held in zip(
            *(pdf[c].tolist() for c in ("seq", "acct_s", "acct_r", "cents", "moved", "base", "key", "exp", "held"))
        ):
            free = max(held, taken.get(key, 0)) <= seq
            if free and base + change.get(sender, 0) >= cents:
                states.append(ACCEPTED)
                change[sender] = change.get(sender, 0) - moved
                change[receiver] = change.get(receiver, 0) + moved
                if key is not None:
                    taken[key] = exp
            else:
                states.append(REFUSED)
        yield pdf.assign(st=states)[WORK_COLUMNS]


def _in_turns(rows: DataFrame, by: str, step) -> DataFrame:
    """Run ``step`` over the rows of each (``by``, turn) in arrival order."""
    return rows.repartition(by, "turn").sortWithinPartitions(by, "turn", "seq").mapInPandas(step, WORK)


def _turn(rank: str, turn_rows: int):
    return F.floor(F.col(rank) / F.lit(turn_rows)).cast("long").alias("turn")


def _with_balances(work: DataFrame, width: int, turn_rows: int, busy: DataFrame, senders: DataFrame | None = None) -> DataFrame:
    """The open requests with the settled balance of the sender before each, and what open requests may change.

    ``senders``: the accounts of all open requests, if they are few. Transfers of other accounts are then not looked at.
    """
    is_open = F.col("st") == F.lit(OPEN)
    row = F.struct(*WORK_COLUMNS)
    sent = work.select(
        F.col("acct_s").alias("acct"),
        "seq",
        F.when(~is_open, -F.col("moved")).alias("sure"),
        F.when(is_open, F.col("moved")).alias("debit"),
        F.lit(None).cast("long").alias("credit"),
        F.when(is_open, row).alias("row"),
    )
    received = work.where(F.col("moved") > 0).select(
        F.col("acct_r").alias("acct"),
        "seq",
        F.when(~is_open, F.col("moved")).alias("sure"),
        F.lit(None).cast("long").alias("debit"),
        F.when(is_open, F.col("moved")).alias("credit"),
        F.lit(None).cast(work.select(row.alias("r")).schema["r"].dataType).alias("row"),
    )
    moves = sent.unionByName(received)
    if senders is not None:
        moves = moves.join(F.broadcast(senders), "acct", "left_semi")
    bounds = prefix.running(
        moves,
        ["acct"],
        "seq",
        [
            prefix.Running("settled", "sum", F.col("sure")),
            prefix.Running("owed", "sum", F.col("debit")),
            prefix.Running("due", "sum", F.col("credit")),
            prefix.Running("rank", "count", F.col("debit")),
        ],
        width,
        inclusive=False,
        null_safe=False,
        busy=busy,
    ).where(F.col("row").isNotNull())
    return bounds.select("row.*", "settled", "owed", "due", _turn("rank", turn_rows)).withColumn(
        "base", F.col("base") + F.col("settled")
    )


def _funds_step(work: DataFrame, width: int, turn_rows: int, busy: DataFrame) -> DataFrame:
    """Open and accepted requests after the accounts were gone through once."""
    return _in_turns(_with_balances(work, width, turn_rows, busy), "acct_s", _pay_in_order).where(F.col("st") != F.lit(REFUSED))


def _with_claims(work: DataFrame, width: int, turn_rows: int, busy: DataFrame) -> DataFrame:
    """The open requests that have a key, with the latest claims before each."""
    is_open = F.col("st") == F.lit(OPEN)
    claims = prefix.running(
        work.where(F.col("key").isNotNull()),
        ["key"],
        "seq",
        [
            prefix.Running("sure", "max", F.when(~is_open, F.col("exp"))),
            prefix.Running("maybe", "max", F.when(is_open, F.col("exp"))),
            prefix.Running("rank", "count", F.when(is_open, F.lit(1))),
        ],
        width,
        inclusive=False,
        null_safe=False,
        busy=busy,
    ).where(is_open)
    return claims.select(
        *[c for c in WORK_COLUMNS if c != "held"],
        F.greatest("held", F.coalesce("sure", F.lit(0))).alias("held"),
        F.coalesce("maybe", F.lit(0)).alias("maybe"),
        _turn("rank", turn_rows),
    )


def _claims_step(work: DataFrame, width: int, turn_rows: int, busy: DataFrame) -> DataFrame:
    """Open and accepted requests with a key after the keys were gone through once."""
    return _in_turns(_with_claims(work, width, turn_rows, busy), "key", _claim_in_order).where(F.col("st") != F.lit(REFUSED))


def _last_step(work: DataFrame, width: int, turn_rows: int, accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Decide all open requests of ``work`` in one task; there are ``LAST_ROWS`` at most."""
    waiting = work.where(F.col("st") == F.lit(OPEN))
    senders = waiting.select(F.col("acct_s").alias("acct")).distinct()
    known = _with_balances(work, width, turn_rows, accounts, senders).select(*WORK_COLUMNS)
    accepted = work.where(F.col("st") == F.lit(ACCEPTED)).join(F.broadcast(waiting.select("key").distinct()), "key", "left_semi")
    keyed = _with_claims(known.where(F.col("key").isNotNull()).unionByName(accepted), width, turn_rows, keys).select(*WORK_COLUMNS)
    rest = known.where(F.col("key").isNull()).unionByName(keyed)
    return rest.repartition(1).sortWithinPartitions("seq").mapInPandas(_decide_the_rest, WORK)


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def _accepted(tables: list[DataFrame]) -> DataFrame:
    return _union([t.where(F.col("st") == F.lit(ACCEPTED)).select("seq") for t in tables])


def _busy_keys(work: DataFrame) -> DataFrame:
    return prefix.busy_values(work.where(F.col("key").isNotNull()), ["key"])


def _open_rows(work: DataFrame) -> int:
    return work.where(F.col("st") == F.lit(OPEN)).count()


def accept_payments(
    requests: DataFrame, width: int, turn_rows: int = TURN_ROWS, last_rows: int = LAST_ROWS
) -> tuple[DataFrame, int]:
    """``seq`` of every accepted request, and the number of rounds it took.

    ``requests``: seq (unique), acct_s, acct_r, amount, open_s (opening balance
    of the sender), key and exp (position from which the claim on the key has
    expired; both null for a request that claims nothing). ``width`` is the
    bucket width of the running scans over ``seq``. ``requests`` is read several times.
    """
    cents = (F.col("amount") * 100).cast("long")
    opening = (F.col("open_s") * 100).cast("long")
    work = requests.select(
        "seq",
        "acct_s",
        "acct_r",
        cents.alias("cents"),
        F.when(F.col("acct_s") == F.col("acct_r"), F.lit(0)).otherwise(cents).alias("moved"),
        opening.alias("base"),
        F.least(opening, F.lit(0)).alias("floor"),
        "key",
        "exp",
        F.lit(0).cast("long").alias("held"),
        F.col("key").isNull().alias("free"),
        F.lit(False).alias("funded"),
        F.lit(OPEN).alias("st"),
    )
    sides = work.select(F.col("acct_s").alias("acct")).unionByName(work.select(F.col("acct_r").alias("acct")))
    accounts = prefix.busy_values(sides, ["acct"])
    keys = _busy_keys(work)
    done, rounds = [work], 0
    while left := _open_rows(work):
        if rounds and left <= last_rows:
            done.append(reliable_checkpoint(_last_step(work, width, turn_rows, accounts, keys)))
            break
        paid = reliable_checkpoint(_funds_step(work, width, turn_rows, accounts))
        accepted = F.col("st") == F.lit(ACCEPTED)
        # claims accepted by the previous round's claims step are new to this scan too
        earlier = work.where(accepted).withColumn("st", F.lit(COUNTED))
        claimed = _claims_step(paid.unionByName(earlier), width, turn_rows, keys)
        work = reliable_checkpoint(paid.where(accepted | F.col("key").isNull()).unionByName(claimed))
        done.append(work)
        rounds += 1
    return _accepted(done), rounds


def accept_claims(requests: DataFrame, width: int, turn_rows: int = TURN_ROWS) -> DataFrame:
    """``seq`` of every request that wins its key when only live claims refuse.

    ``requests``: seq (unique), key and exp, as for :func:`accept_payments`;
    every row has a key.
    """
    zero = F.lit(0).cast("long")
    text = F.lit(None).cast("string")
    work = reliable_checkpoint(
        requests.select(
            "seq",
            text.alias("acct_s"),
            text.alias("acct_r"),
            *[zero.alias(c) for c in ("cents", "moved", "base", "floor")],
            "key",
            "exp",
            zero.alias("held"),
            F.lit(False).alias("free"),
            F.lit(True).alias("funded"),
            F.lit(OPEN).alias("st"),
        )
    )
    keys = _busy_keys(work)
    done = [work]
    while _open_rows(work):
        work = reliable_checkpoint(_claims_step(work, width, turn_rows, keys))
        done.append(work)
    return _accepted(done)
