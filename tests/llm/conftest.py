"""Small tables that the tests of the training-data operators build themselves."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
