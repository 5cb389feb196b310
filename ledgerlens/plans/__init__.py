"""Jobs over a data folder: reports, loads and table maintenance."""
