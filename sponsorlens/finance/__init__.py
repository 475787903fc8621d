"""ROI, spend and growth reports. Each budget is counted once, and monthly series have no gaps."""
