"""Language identification and license detection for deciding which documents may be used."""
