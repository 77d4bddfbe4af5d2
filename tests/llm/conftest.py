import tempfile

import pytest


@pytest.fixture(autouse=True, scope="session")
def shared_folder(spark):
    """Where operators write intermediate results."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="corpus-tests-"))
