"""The command line runs its jobs against a folder of tables."""

from __future__ import annotations

import os

from tierline.__main__ import main


def test_quality_and_enrich_commands(spark, odd, scratch, capsys):
    main(["quality", odd])
    printed = capsys.readouterr().out
    assert "position" in printed and "page_id" in printed
    main(["enrich", odd, os.path.join(scratch, "vehicles")])
    printed = capsys.readouterr().out
    assert "store:" in printed and "failures:" in printed
    assert os.path.isdir(os.path.join(scratch, "vehicles", "store"))
