import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="ledgerline-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
