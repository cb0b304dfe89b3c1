"""Jobs that move data between the zones of a lakehouse, for any configured dataset."""
