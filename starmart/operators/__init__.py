"""Generic DataFrame -> DataFrame operators, independent of the arrivals domain."""
