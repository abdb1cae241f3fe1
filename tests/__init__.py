"""The test suite. TEST_DATA_DIR names the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
