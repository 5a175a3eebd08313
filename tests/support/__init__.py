"""Row builders, assertion helpers and pure Python reference implementations of jobs that SQL cannot express."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
