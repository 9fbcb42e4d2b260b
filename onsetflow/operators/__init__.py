"""Generic, skew-tolerant DataFrame operators that do not depend on any clinical column."""
