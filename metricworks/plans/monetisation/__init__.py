"""In-game monetisation reports: payer conversion, item popularity and purchase frequency."""
