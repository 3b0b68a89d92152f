from wakeledger.cli import main

main()
