"""Jobs that write results: the study, its daily batch and table maintenance."""
