"""Models for adjusted ease scores, difficulty profiles and missing value imputation."""
