"""Date binding, template matching, dated names, batches and the run log."""

import datetime as dt
import os
import tempfile
from tallyspark.sources.files import file_catalog


def test_file_catalog_lists_one_folder(spark):
    base = tempfile.mkdtemp(prefix="scripts-")
    os.makedirs(os.path.join(base, "scripts", "old"))
    files = {"a.sql": "SELECT 1\r\n", "_draft.sql": "x", "empty.sql": "", "b.sql.bak": "no", "c.txt": "no",
             "old/d.sql": "no", "bom.sql": "\ufeffSELECT 2"}
    for name, text in files.items():
        with open(os.path.join(base, "scripts", name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = {r["name"]: (r["path"], r["stem"], r["content"])
           for r in file_catalog(spark, f"{base}/scripts", ".sql", display_folder="scripts").collect()}
    assert set(got) == {"a.sql", "_draft.sql", "empty.sql", "bom.sql"}
    assert got["a.sql"] == ("scripts/a.sql", "a", "SELECT 1\r\n")
    assert got["bom.sql"][2] == "\ufeffSELECT 2" and got["empty.sql"][2] == ""
    assert file_catalog(spark, f"{base}/missing").count() == 0
