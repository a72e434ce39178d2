-- Each sale's chain of onward purchases, followed one step at a time.
WITH RECURSIVE moves AS (
    SELECT transaction_id, seller_client_id, buyer_client_id, closing_date, agreed_price
    FROM deals JOIN listings USING (listing_id)
    WHERE deals.status = 'Closed' AND service_name IN ('Sell', 'Buy')
), steps AS (
    SELECT sold.transaction_id AS id, sold.agreed_price,
           first(bought.transaction_id ORDER BY bought.closing_date, bought.transaction_id) AS next_id
    FROM moves sold
    LEFT JOIN moves bought
      ON bought.buyer_client_id = sold.seller_client_id
     AND bought.closing_date > sold.closing_date AND bought.closing_date <= sold.closing_date + 60
    GROUP BY ALL
), walks (transaction_id, next_transaction_id, last_transaction_id, links, chain_volume, ahead) AS (
    SELECT id, next_id, id, 0, agreed_price::DECIMAL(22, 2), next_id FROM steps
    UNION ALL
    SELECT transaction_id, next_transaction_id, id, links + 1, chain_volume + agreed_price, next_id
    FROM walks JOIN steps ON id = ahead
)
SELECT * EXCLUDE (ahead) FROM walks WHERE ahead IS NULL
