"""Jobs that evaluate recorded assistant runs and maintain assistant configuration."""
