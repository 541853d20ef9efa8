"""Synthetic CSV exports for one account, with hand-calculated expected outputs."""

TRANSFERS_CSV = """\
createdAt,type,debitAsset,creditAsset,debitAmount,creditAmount,transactionHash,status,confirmedAt,fromAddress,toAddress
2023-03-01T08:00:59.999Z,WITHDRAWAL,USDC,USDC,50,50,0xa5,PENDING,,,
2023-02-10T20:05:30.400Z,FAST_WITHDRAWAL,USDC,USDC,200.5,195.25,0xa4,CONFIRMED,2023-02-10T20:09:00.000Z,0xf1,0xf2
2023-01-15T12:30:05.250Z,DEPOSIT,ETH,USDC,0.5,800.123456,0xa3,CONFIRMED,2023-01-15T12:31:00.000Z,,
2023-01-10T09:00:00.000Z,DEPOSIT,,USDC,10,10,0xa2,CONFIRMED,2023-01-10T09:01:00.000Z,,
2022-12-31T23:59:59.000Z,DEPOSIT,USDC,USDC,1000,1000,0xa1,CONFIRMED,2023-01-01T00:02:00.000Z,,
never,DEPOSIT,USDC,USDC,1e-7,1e-7,0xa0,"lost, ""retry""\",,,
"""

FUNDING_CSV = """\
effectiveAt,market,payment
2023-01-05T01:00:00.000Z,BTC-USD,-0.00000000004
2023-01-04T01:00:00.000Z,BTC-USD,oops
2023-01-03T00:00:00.000Z,BTC-USD,0.75
2023-01-02T23:00:00.000Z,ETH-USD,0.25
2023-01-02T11:00:00.000Z,BTC-USD,-1.5
,BTC-USD,9
"""

# BTC has a closed long, a closed short and an open long. ETH flips from long to short in one fill.
TRADES_CSV = """\
createdAt,market,side,size,price,fee
2023-01-08T00:00:10.000Z,BTC-USD,BUY,1,21000,10
2023-01-07T23:59:59.999Z,BTC-USD,BUY,0.7,22000,7
2023-01-06T11:00:00.000Z,ETH-USD,BUY,3,1550,2
2023-01-06T09:00:00.000Z,BTC-USD,SELL,0.4,22800,4
2023-01-06T08:00:00.000Z,BTC-USD,BUY,0.2,22500,2
2023-01-05T12:00:05.000Z,BTC-USD,SELL,0.5,23000,0
2023-01-04T16:00:00.000Z,1INCH-USD,BUY,0.00005,0.4,0
2023-01-04T15:00:00.000Z,1INCH-USD,SELL,0.00005,0.5,0
2023-01-04T11:00:00.000Z,ETH-USD,SELL,5,1600,4
2023-01-03T09:30:00.000Z,BTC-USD,SELL,0.3,22000,-0.5
2023-01-02T11:00:00.000Z,ETH-USD,BUY,2,1500,1.5
2023-01-02T10:00:45.900Z,BTC-USD,BUY,0.2,21000,2.1
2023-01-02T10:00:15.100Z,BTC-USD,BUY,0.1,20000,1
"""

UPLOADS = {
    "Transfers.csv": TRANSFERS_CSV,
    "Funding.csv": FUNDING_CSV,
    "Trades.csv": TRADES_CSV,
}

EXPECTED_FILES = {
    "Output/Transfers.csv": """\
Ledger Date,Currency,creditAsset,creditAmount,TxHash,status,confirmedAt,fromAddress,toAddress,Amount
2022-12-31 23:59:00,USDC,USDC,1000,0xa1,CONFIRMED,2023-01-01T00:02:00.000Z,,,1000
2023-01-10 09:00:00,,USDC,10,0xa2,CONFIRMED,2023-01-10T09:01:00.000Z,,,10
2023-01-15 12:30:00,ETH,USDC,800.123456,0xa3,CONFIRMED,2023-01-15T12:31:00.000Z,,,0.5
2023-02-10 20:05:00,USDC,USDC,195.25,0xa4,CONFIRMED,2023-02-10T20:09:00.000Z,0xf1,0xf2,-200.5
2023-03-01 08:00:00,USDC,USDC,50,0xa5,PENDING,,,,50
,USDC,USDC,0.0000001,0xa0,"lost, ""retry""\",,,,0.0000001
""",
    "Output/Deposit_Swaps.csv": """\
Date,Sent Amount,Sent Currency,Received Amount,Received Currency,TxHash,Fee Amount,Fee Currency,Label,Description
2023-01-15T12:30:05.250Z,0.5,ETH,800.123456,USDC,0xa3,,USDC,Swap,Auto Deposit
2023-01-10T09:00:00.000Z,10,,10,USDC,0xa2,,USDC,Swap,Auto Deposit
""",
    "Output/Funding.csv": """\
Ledger Date,Amount,Label,Currency,Description
2023-01-02 00:00:00,-1.25,Margin Fee,USDC,Funding
2023-01-03 00:00:00,0.75,Lending Interest,USDC,Funding
2023-01-04 00:00:00,0,Lending Interest,USDC,Funding
2023-01-05 00:00:00,0,Lending Interest,USDC,Funding
""",
    "Output/Trades.csv": """\
Ledger Date,Pair,Side,Amount,Price,Total,Fee Amount,Fee Currency
2023-01-08 00:00:00,BTC-USDC,Buy,1,21000,21000,-10,USDC
2023-01-07 23:59:00,BTC-USDC,Buy,0.7,22000,15400,-7,USDC
2023-01-06 11:00:00,ETH-USDC,Buy,3,1550,4650,-2,USDC
2023-01-06 09:00:00,BTC-USDC,Sell,-0.4,22800,-9120,-4,USDC
2023-01-06 08:00:00,BTC-USDC,Buy,0.2,22500,4500,-2,USDC
2023-01-05 12:00:00,BTC-USDC,Sell,-0.5,23000,-11500,0,USDC
2023-01-04 16:00:00,1INCH-USDC,Buy,0.00005,0.4,0.00002,0,USDC
2023-01-04 15:00:00,1INCH-USDC,Sell,-0.00005,0.5,-0.000025,0,USDC
2023-01-04 11:00:00,ETH-USDC,Sell,-5,1600,-8000,-4,USDC
2023-01-03 09:30:00,BTC-USDC,Sell,-0.3,22000,-6600,-0.5,USDC
2023-01-02 11:00:00,ETH-USDC,Buy,2,1500,3000,-1.5,USDC
2023-01-02 10:00:00,BTC-USDC,Buy,0.2,21000,4200,-2.1,USDC
2023-01-02 10:00:00,BTC-USDC,Buy,0.1,20000,2000,-1,USDC
""",
    "Output/USDC_Loans.csv": """\
Date,Received Amount,Received Currency,Sent Amount,Sent Currency,Label
2023-01-02 09:59:00,6200,USDC,,,Margin Loan
2023-01-02 10:59:00,3000,USDC,,,Margin Loan
2023-01-03 09:31:00,,,6200,USDC,Margin Repayment
2023-01-06 11:01:00,,,3000,USDC,Margin Repayment
2023-01-07 23:59:00,21000,USDC,,,Margin Loan
2023-01-08 00:01:00,,,21000,USDC,Margin Repayment
""",
    "Output/Crypto_Loans.csv": """\
Date,Received Amount,Received Currency,Sent Amount,Sent Currency,Label
2023-01-04 14:59:00,0.00005,1INCH,,,Margin Loan
2023-01-04 16:01:00,,,0.00005,1INCH,Margin Repayment
2023-01-05 11:59:00,0.7,BTC,,,Margin Loan
2023-01-08 00:00:00,,,0.7,BTC,Margin Repayment
""",
    "Trade_Data/BTC-USDC.csv": """\
,Ledger Date,Pair,Side,Amount,Price,Total,Fee Amount,Fee Currency,Running Sum,Block
0,2023-01-02 10:00:00,BTC-USDC,Buy,0.1,20000,2000,-1,USDC,0.1,0
1,2023-01-02 10:00:00,BTC-USDC,Buy,0.2,21000,4200,-2.1,USDC,0.3,0
2,2023-01-03 09:30:00,BTC-USDC,Sell,-0.3,22000,-6600,-0.5,USDC,0,0
3,,,,,,,,,,1
4,2023-01-05 12:00:00,BTC-USDC,Sell,-0.5,23000,-11500,0,USDC,-0.5,1
5,2023-01-06 08:00:00,BTC-USDC,Buy,0.2,22500,4500,-2,USDC,-0.3,1
6,2023-01-06 09:00:00,BTC-USDC,Sell,-0.4,22800,-9120,-4,USDC,-0.7,1
7,2023-01-07 23:59:00,BTC-USDC,Buy,0.7,22000,15400,-7,USDC,0,1
8,,,,,,,,,,2
9,2023-01-08 00:00:00,BTC-USDC,Buy,1,21000,21000,-10,USDC,1,2
""",
    "Sell_Side_Data/BTC-USDC.csv": """\
Date,Received Amount,Received Currency,Sent Amount,Sent Currency,Label
2023-01-05 11:59:00,0.7,BTC,,,Margin Loan
2023-01-08 00:00:00,,,0.7,BTC,Margin Repayment
""",
    "Buy_Side_Data/ETH-USDC.csv": """\
Date,Received Amount,Received Currency,Sent Amount,Sent Currency,Label
2023-01-02 10:59:00,3000,USDC,,,Margin Loan
2023-01-06 11:01:00,,,3000,USDC,Margin Repayment
""",
}
OTHER_FILES = (
    "Trade_Data/ETH-USDC.csv",
    "Trade_Data/1INCH-USDC.csv",
    "Buy_Side_Data/BTC-USDC.csv",
    "Sell_Side_Data/1INCH-USDC.csv",
)
