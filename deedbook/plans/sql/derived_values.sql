-- What each resolved record adds to the feed.
-- uses: resolved_records
SELECT raw_id, row_no, seller_client_id, buyer_client_id, turnout, closing_date, commission FROM resolved_records
