"""Models fitted on the panels: peers, styles, fair PBR, loss risk and missing-value imputation."""
