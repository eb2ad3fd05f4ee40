"""The shared folder follows the session's settings."""

from __future__ import annotations

from types import SimpleNamespace

from tierboard.session import checkpoint_root


def _session(settings: dict[str, str]):
    """A made-up session that only knows its settings and its checkpoint folder."""
    chosen = []
    context = SimpleNamespace(getCheckpointDir=lambda: chosen[-1] if chosen else None, setCheckpointDir=chosen.append)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                           sparkContext=context)


def test_named_folder_wins_over_the_warehouse():
    settings = {"spark.sql.warehouse.dir": "store://w/"}
    assert checkpoint_root(_session(settings)) == "store://w/_checkpoints"
    assert checkpoint_root(_session(settings | {"spark.checkpoint.dir": "store://c"})) == "store://c"
