"""Exchange rates: response parsing, gap-filled daily series and currency conversion."""
