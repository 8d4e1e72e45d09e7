SELECT state, (row_number() OVER (ORDER BY revenue DESC, state))::INT AS place, revenue, orders, customers
FROM $state_summary
QUALIFY place <= 15
