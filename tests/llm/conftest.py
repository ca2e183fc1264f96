import pytest

from corkwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.support import settings


@pytest.fixture(params=["small", "huge"])
def at_any_size(request, spark):
    """Run a test with the default config, then with broadcasts off and a low group size limit."""
    large_scale_conf = {
        MAX_BROADCAST_BYTES: "0",
        MAX_GROUP_ROWS: "4000",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, large_scale_conf if request.param == "huge" else {}):
        yield
