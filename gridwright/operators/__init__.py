"""Generic DataFrame -> DataFrame operators, independent of the warehouse layout."""
