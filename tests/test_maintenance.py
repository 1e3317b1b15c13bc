"""Tests for stored tables and models under repeated, rebatched and interrupted updates."""

import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.plans.refresh import RefreshableModel
from halfstar.queries import modelling_sql
from halfstar.sources.sinks import write_results
from halfstar.sources.tables import read_tables
from tests.support import assert_same_rows, rows, run_sql


def test_refresh_handles_overlapping_batches_replays_and_interrupted_save(
    spark, awkward_data, tmp_path, monkeypatch
):
    history, messages = read_tables(spark, awkward_data, "ratings", "new_ratings")
    model = RefreshableModel(spark, str(tmp_path))
    with pytest.raises(ValueError, match="start_from"):
        model.refresh(messages)
    model.start_from(history)
    model.refresh(messages.filter("message_id < 400"))
    previous_model = model.load()

    def fail_after_partial_save(self, path):
        write_results(self.effects["movie"], f"{path}/movie_effects")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(AdditiveModel, "save", fail_after_partial_save)
        with pytest.raises(InterruptedError):
            model.refresh(messages.filter("message_id >= 300"))
    assert (model.version(), model.load().mu) == (1, previous_model.mu)

    for _ in range(2):
        model.refresh(messages.filter("message_id >= 300"))
        assert model.version() == 2
    assert_same_rows(
        model.effect_rows(), run_sql(awkward_data, modelling_sql.REFRESH_MODEL)
    )
