"""Annual financial filings from both eras: legacy row dumps and XML facts."""
