"""Evaluate models trained on staff reviews against held-out reviews."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.functions.text import fold_text
from playmart.models import queries, screening
from playmart.snapshot import Snapshot
from tests.compare import assert_rows, fetch
from tests.rows import catalog, events, create_dataframe, play


def account_reviews(spark, rows):
    return create_dataframe(spark, rows, user_id="bigint", verdict="string")


def match_reviews(spark, rows):
    return create_dataframe(
        spark,
        rows,
        user_id="bigint",
        session_id="bigint",
        ts="bigint",
        song_id="string",
    )


def test_fold_text_normalizes_case_accents_punctuation_and_whitespace(spark):
    cases = [
        ("Ylagén's  Vé/La", "ylagens ve la"),
        ("a_(B)", "a b"),
        (" ?! ", "?!"),
        (" ", None),
    ]
    cases += [(None, None)]
    text_df = create_dataframe(spark, cases, text="string")
    assert_rows(text_df.select("text", fold_text("text")), cases)


def test_partner_lengths_exceeding_decimal_precision_are_read_as_null(spark, tmp_path):
    wide_decimals = pa.array(
        [Decimal("92233720368547.5"), Decimal(200)], pa.decimal128(19, 5)
    )
    table = pa.table({"length": wide_decimals.view(pa.decimal128(18, 5))})
    pq.write_table(table, tmp_path / "partner_log.parquet")
    assert_rows(
        Snapshot(spark, str(tmp_path)).partner_events.select("length"),
        [(None,), (200,)],
    )


def test_bots_score_higher_than_humans_on_held_out_accounts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts = dict(fetch(data_dir, "SELECT user_id, verdict FROM account_reviews"))
    rows = queries.screen_partner_accounts(spark, data_dir).collect()
    accounts = fetch(
        data_dir, "SELECT DISTINCT user_id FROM partner_log WHERE user_id IS NOT NULL"
    )
    assert_rows([row[:1] for row in rows], accounts)
    bot_scores, human_scores = (
        np.array(
            [
                row.probability
                for row in rows
                if row.held_out and verdicts[row.user_id] == label
            ]
        )
        for label in ("automated", "human")
    )
    assert (bot_scores[:, None] > human_scores).mean() > 0.85
    assert np.mean([row.flagged for row in rows]) == pytest.approx(1 / 8, abs=0.07)


def test_no_accounts_are_flagged_without_reviews(spark, warehouse):
    edge_cases = [
        play(1, None),
        play(None, 5),
        play(2, 1_580_000_000_000, None, length=0),
        {"user_id": 3},
    ]
    screened_df = screening.screen_accounts(
        warehouse, events(spark, edge_cases * 2), account_reviews(spark, [])
    )
    assert_rows(
        screened_df.select("user_id", "plays", "flagged"),
        [(1, 0, False), (2, 1, False), (3, 0, False)],
    )
