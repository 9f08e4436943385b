SELECT request_id, maturity, t1, t2, zero_rate FROM ${priced_flows}
