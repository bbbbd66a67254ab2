"""Tests for the featureloom library."""

import pytest

pytest.register_assert_rewrite("tests.support")
