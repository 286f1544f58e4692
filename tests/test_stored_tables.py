"""Stored tables follow their inputs, and old versions go."""

import os
import shutil
from quarry.session import Workspace
from quarry.sources.tables import OLD_VERSIONS, replace_table


def test_old_versions_go(spark, tmp_path):
    ws = Workspace.for_inputs(spark, str(tmp_path))
    tables = [replace_table(ws, spark.range(n), "numbers") for n in range(1, 6)]
    assert [t.count() for t in tables[-OLD_VERSIONS - 1:]] == [3, 4, 5]
    assert sum(name.startswith("numbers") for name in os.listdir(ws.path("tables"))) == OLD_VERSIONS + 1
