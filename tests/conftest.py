import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from fleetlens.session import local_session, work_dir

    session = local_session(cores=4, shuffle_partitions=8)
    work_dir(session)
    yield session
    session.stop()
