-- Rows whose parent is missing.
WITH links (table_name, row_id, column_name, parent_table, missing_id) AS (
    SELECT 'agents', agent_id, 'office_id', 'offices', office_id FROM agents
    UNION ALL SELECT 'brokerage_clients', client_id, 'assigned_agent_id', 'agents', assigned_agent_id
              FROM brokerage_clients
    UNION ALL SELECT 'school_proximity', proximity_id, 'property_id', 'brokerage_properties', property_id
              FROM school_proximity
    UNION ALL SELECT 'listings', listing_id, 'property_id', 'brokerage_properties', property_id FROM listings
    UNION ALL SELECT 'listings', listing_id, 'seller_client_id', 'brokerage_clients', seller_client_id FROM listings
    UNION ALL SELECT 'listings', listing_id, 'agent_id', 'agents', agent_id FROM listings
    UNION ALL SELECT 'deals', transaction_id, 'listing_id', 'listings', listing_id FROM deals
    UNION ALL SELECT 'deals', transaction_id, 'buyer_client_id', 'brokerage_clients', buyer_client_id FROM deals
    UNION ALL SELECT 'deals', transaction_id, 'closing_agent_id', 'agents', closing_agent_id FROM deals
    UNION ALL SELECT 'revenues', revenue_id, 'transaction_id', 'deals', transaction_id FROM revenues
    UNION ALL SELECT 'expenses', expense_id, 'transaction_id', 'deals', transaction_id FROM expenses
    UNION ALL SELECT 'open_houses', open_house_id, 'listing_id', 'listings', listing_id FROM open_houses
    UNION ALL SELECT 'open_houses', open_house_id, 'agent_id', 'agents', agent_id FROM open_houses
    UNION ALL SELECT 'open_house_attendees', attendee_id, 'open_house_id', 'open_houses', open_house_id
              FROM open_house_attendees
    UNION ALL SELECT 'open_house_attendees', attendee_id, 'client_id', 'brokerage_clients', client_id
              FROM open_house_attendees
), parents (parent_table, missing_id) AS (
    SELECT 'offices', office_id FROM offices
    UNION ALL SELECT 'agents', agent_id FROM agents
    UNION ALL SELECT 'brokerage_clients', client_id FROM brokerage_clients
    UNION ALL SELECT 'brokerage_properties', property_id FROM brokerage_properties
    UNION ALL SELECT 'listings', listing_id FROM listings
    UNION ALL SELECT 'deals', transaction_id FROM deals
    UNION ALL SELECT 'open_houses', open_house_id FROM open_houses
)
SELECT * FROM links ANTI JOIN parents USING (parent_table, missing_id) WHERE missing_id IS NOT NULL
